WITH blocks AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY ip ORDER BY event_time) + INTERVAL 10 MINUTE AS opens
    FROM bad
    WHERE topic = 'firewall_events' AND ip IS NOT NULL
)
SELECT
    ip AS source_ip, min(event_time) AS first_event, max(event_time) AS last_event,
    count(*) AS blocked_connections, count(*) FILTER (detail = 'critical') AS critical_connections
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ip ORDER BY event_time) AS attack FROM blocks)
GROUP BY ip, attack
