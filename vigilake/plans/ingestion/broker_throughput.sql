SELECT
    *,
    sum(records) OVER (PARTITION BY topic ORDER BY minute_start RANGE INTERVAL 4 MINUTE PRECEDING) / 300
        AS records_per_second
FROM (
    SELECT
        topic, date_trunc('minute', sent) AS minute_start, count(*) AS records,
        coalesce(sum(octet_length("value")), 0)::BIGINT AS value_bytes,
        count(DISTINCT "partition") AS active_partitions
    FROM wire
    GROUP BY ALL
)
