WITH hours AS (SELECT topic, date_trunc('hour', event_time) AS hour_start, count(*) AS bad_events FROM bad GROUP BY ALL)
SELECT
    topic, hour_start, bad_events, day_before / 24 AS baseline,
    bad_events >= 10 AND bad_events * 8 > day_before AS is_spike
FROM hours, (
    SELECT
        coalesce(sum(other.bad_events) FILTER (other.hour_start >= hours.hour_start - INTERVAL 24 HOUR), 0)
            AS day_before,
        min(other.hour_start) AS first_hour
    FROM hours AS other
    WHERE other.topic = hours.topic AND other.hour_start < hours.hour_start
)
WHERE hour_start >= first_hour + INTERVAL 24 HOUR
