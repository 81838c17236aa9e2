SELECT * REPLACE (coalesce(is_bad, false) AS is_bad)
FROM (
    SELECT
        'auth_logs' AS topic, event_time, source_ip AS ip, username, NULL::VARCHAR AS target, status AS outcome,
        status = 'failed' AS is_bad
    FROM auth
    UNION ALL
    SELECT 'firewall_events', event_time, source_ip, NULL, destination_ip, action, action = 'blocked' FROM firewall
    UNION ALL
    SELECT 'api_gateway_logs', event_time, client_ip, username, endpoint, status::VARCHAR, status >= 400 FROM api
)
WHERE event_time IS NOT NULL
