WITH judged AS (
    SELECT
        *,
        max(event_time) OVER (PARTITION BY topic ORDER BY landed GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - to_minutes(if(topic = 'auth_logs', 10, 5)) AS cutoff,
        [date_trunc('minute', event_time) + to_minutes(ahead) FOR ahead IN range(1, 6)] AS window_ends
    FROM bad
)
SELECT
    topic, landed::DATE AS ingestion_date, count(*) AS bad_events,
    count(*) FILTER (event_time < cutoff) AS late_events,
    sum(len([ending FOR ending IN window_ends IF ending <= cutoff]))::BIGINT AS lost_counts,
    max(epoch_us(cutoff) - epoch_us(event_time)) FILTER (event_time < cutoff) / 1e6 AS max_late_seconds
FROM judged
GROUP BY ALL
