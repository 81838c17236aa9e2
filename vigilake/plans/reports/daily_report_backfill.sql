WITH days AS (
    SELECT
        topic, window_start::DATE AS report_date, sum(event_count)::BIGINT AS total, max(event_count) AS peak_count,
        first(ip ORDER BY event_count DESC, window_start, ip NULLS LAST) AS top_ip
    FROM gold
    GROUP BY ALL
)
SELECT
    topic, report_date, total,
    (SELECT count(*) FROM bad WHERE bad.topic = days.topic AND event_time::DATE = report_date) AS bad_events,
    peak_count, top_ip
FROM days
