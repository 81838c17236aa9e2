SELECT
    sent AS kafka_timestamp, landed AS ingestion_timestamp, "timestamp",
    fields['event_type'] AS event_type, fields['method'] AS method, fields['endpoint'] AS endpoint,
    fields['status']::INTEGER AS status, fields['client_ip'] AS client_ip, fields['username'] AS username,
    fields['response_time_ms']::INTEGER AS response_time_ms,
    fields['user_agent'] AS user_agent, fields['request_id'] AS request_id
FROM payloads
WHERE origin = 'bronze' AND topic = 'api_gateway_logs'
