SELECT
    window_start, window_start + INTERVAL 5 MINUTE AS window_end, ip,
    count(*) FILTER (topic = 'auth_logs') AS failed_attempts,
    count(*) FILTER (topic = 'firewall_events') AS blocked_connections,
    count(*) FILTER (topic = 'api_gateway_logs') AS error_count,
    count(DISTINCT topic)::INTEGER AS topics
FROM bad_in_windows
WHERE ip IS NOT NULL
GROUP BY window_start, ip
HAVING count(DISTINCT topic) >= 2
