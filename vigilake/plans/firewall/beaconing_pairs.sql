WITH gaps AS (
    SELECT
        *,
        epoch_us(event_time) - lag(epoch_us(event_time)) OVER (
            PARTITION BY source_ip, destination_ip ORDER BY event_time
        ) AS gap
    FROM (SELECT DISTINCT source_ip, destination_ip, event_time FROM firewall)
    WHERE source_ip IS NOT NULL AND destination_ip IS NOT NULL AND event_time IS NOT NULL
),
periods AS (
    SELECT source_ip, destination_ip, list(gap ORDER BY gap NULLS LAST)[(count(gap) + 1) // 2] AS period
    FROM gaps
    GROUP BY ALL
)
SELECT
    source_ip, destination_ip, count(*) AS contacts, period / 1e6 AS period_seconds,
    count(*) FILTER (abs(gap - period) * 10 <= period) AS regular_gaps,
    min(event_time) AS first_seen, max(event_time) AS last_seen
FROM gaps JOIN periods USING (source_ip, destination_ip)
GROUP BY source_ip, destination_ip, period
HAVING contacts >= 10 AND regular_gaps * 5 >= count(gap) * 4
