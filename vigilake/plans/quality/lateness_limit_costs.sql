WITH arrivals AS (
    SELECT
        *,
        max(event_time) OVER (PARTITION BY topic ORDER BY landed GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS newest_before
    FROM bad
)
SELECT
    topic, limit_minutes, count(*) FILTER (event_time < newest_before - to_minutes(limit_minutes)) AS late_events,
    count(*) AS bad_events, late_events / bad_events AS late_share
FROM (SELECT *, unnest([1, 5, 10, 30, 60, 360, 1440]) AS limit_minutes FROM arrivals)
GROUP BY topic, limit_minutes
