SELECT DISTINCT
    "timestamp", event_type, method, endpoint, status, client_ip, username, response_time_ms, user_agent, request_id
FROM api
WHERE event_time IS NOT NULL
