WITH inbound AS (
    SELECT
        *, min(event_time) FILTER (action = 'allowed') OVER (PARTITION BY destination_ip, destination_port) AS opened_at
    FROM firewall
    WHERE starts_with(destination_ip, '10.') AND NOT starts_with(source_ip, '10.')
        AND destination_port IS NOT NULL AND event_time IS NOT NULL
)
SELECT
    destination_ip, destination_port, opened_at,
    count(*) FILTER (action = 'allowed') AS allowed_connections,
    count(DISTINCT source_ip) FILTER (action = 'allowed') AS allowed_sources,
    count(*) FILTER (action = 'blocked' AND event_time < opened_at) AS blocked_before,
    min(event_time) FILTER (action = 'blocked') AS shut_since
FROM inbound
GROUP BY ALL
HAVING blocked_before >= 3
