WITH sightings AS (
    SELECT * FROM (
        SELECT source_ip AS ip, event_time AS seen_at, username FROM auth WHERE status = 'success'
        UNION
        SELECT client_ip, event_time, username FROM api WHERE status IN (200, 201)
    )
    WHERE username NOT IN ('', 'unknown')
), unnamed AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, * FROM (
        SELECT 'firewall_events' AS topic, event_time, source_ip AS ip, destination_ip AS target, action AS outcome
        FROM firewall
        UNION ALL
        SELECT 'api_gateway_logs', event_time, client_ip, endpoint, status::VARCHAR
        FROM api WHERE coalesce(username, '') IN ('', 'unknown')
    )
    WHERE event_time IS NOT NULL AND ip IS NOT NULL
)
SELECT
    topic,
    event_time,
    unnamed.ip,
    target,
    outcome,
    first(username ORDER BY seen_at DESC, username) AS account,
    max(seen_at) AS seen_at,
    count(DISTINCT username) > 1 AS ambiguous
FROM unnamed
LEFT JOIN sightings ON sightings.ip = unnamed.ip AND seen_at BETWEEN event_time - INTERVAL 24 HOUR AND event_time
GROUP BY row_id, topic, event_time, unnamed.ip, target, outcome
