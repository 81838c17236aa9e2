WITH counts AS (
    SELECT topic, event_time::DATE AS event_date, ip, count(*) AS bad_events FROM bad WHERE ip IS NOT NULL GROUP BY ALL
)
SELECT
    topic, event_date, (row_number() OVER (that_day ORDER BY bad_events DESC, ip))::INTEGER AS "position",
    ip, bad_events, bad_events / sum(bad_events) OVER that_day AS share,
    coalesce((
        SELECT earlier.bad_events
        FROM counts AS earlier
        WHERE earlier.topic = counts.topic AND earlier.ip = counts.ip AND earlier.event_date = counts.event_date - 1
    ), 0) AS previous_day_events
FROM counts
WINDOW that_day AS (PARTITION BY topic, event_date)
QUALIFY "position" <= 10
