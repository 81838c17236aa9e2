WITH attempts AS (
    SELECT
        *, date_trunc('hour', event_time) AS hour_start,
        count(*) FILTER (status = 'failed') OVER (PARTITION BY hour_start, source_ip, username) AS on_username
    FROM auth
    WHERE source_ip IS NOT NULL AND username IS NOT NULL AND event_time IS NOT NULL
)
SELECT
    hour_start, source_ip, count(DISTINCT username) FILTER (status = 'failed') AS usernames,
    count(*) FILTER (status = 'failed') AS failed_attempts, max(on_username) AS max_per_username,
    count(DISTINCT username) FILTER (status = 'success') AS opened_accounts
FROM attempts
GROUP BY hour_start, source_ip
HAVING usernames >= 10
