WITH arrivals AS (SELECT landed FROM auth UNION ALL SELECT landed FROM firewall UNION ALL SELECT landed FROM api)
SELECT
    ip, min(event_time) AS first_seen, max(event_time) AS last_seen,
    count(*) FILTER (topic = 'auth_logs') AS failed_logins,
    count(*) FILTER (topic = 'firewall_events') AS blocked_connections,
    count(*) FILTER (topic = 'api_gateway_logs') AS api_errors,
    count(DISTINCT event_time::DATE) AS active_days,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged' END AS change
FROM (SELECT *, landed::DATE = (SELECT max(landed)::DATE FROM arrivals) AS is_new FROM bad WHERE ip IS NOT NULL)
GROUP BY ip
