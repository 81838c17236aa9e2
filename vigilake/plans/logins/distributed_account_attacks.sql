WITH failures AS (
    SELECT date_trunc('hour', event_time) AS hour_start, username, source_ip, EXISTS (
        FROM auth AS earlier
        WHERE earlier.status = 'success' AND earlier.username = auth.username AND earlier.source_ip = auth.source_ip
            AND earlier.event_time < date_trunc('hour', auth.event_time)
    ) AS is_familiar
    FROM auth
    WHERE status = 'failed' AND source_ip IS NOT NULL AND username IS NOT NULL AND event_time IS NOT NULL
)
SELECT
    hour_start, username, count(DISTINCT source_ip) AS sources, count(*) AS failed_attempts,
    count(DISTINCT source_ip) FILTER (NOT is_familiar) AS unfamiliar_sources
FROM failures
GROUP BY hour_start, username
HAVING sources >= 5
