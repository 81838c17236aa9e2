WITH hot AS (
    SELECT *, window_start > lag(window_end) OVER (PARTITION BY ip ORDER BY window_start) AS follows_gap
    FROM gold
    WHERE topic = 'auth_logs' AND ip IS NOT NULL AND event_count >= 10
),
incidents AS (
    SELECT ip, min(window_start) AS incident_start, max(window_end) AS incident_end, max(event_count) AS peak_attempts
    FROM (SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY ip ORDER BY window_start) AS incident FROM hot)
    GROUP BY ip, incident
)
SELECT
    source_ip, incident_start, incident_end, peak_attempts,
    count(*) AS failed_attempts, count(DISTINCT username) AS usernames
FROM incidents JOIN auth ON source_ip = ip AND event_time >= incident_start AND event_time < incident_end
WHERE status = 'failed'
GROUP BY ALL
