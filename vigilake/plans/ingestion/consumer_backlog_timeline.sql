WITH records AS (
    SELECT topic, min(sent) AS sent, min(landed) AS landed FROM bronze GROUP BY topic, "partition", "offset"
),
moves AS (
    SELECT topic, date_trunc('minute', sent) AS minute_start, 1 AS step FROM records
    UNION ALL SELECT topic, date_trunc('minute', landed), -1 FROM records
)
SELECT
    topic, minute_start, count(*) FILTER (step = 1) AS sent, count(*) FILTER (step = -1) AS landed,
    (sum(sum(step)) OVER (PARTITION BY topic ORDER BY minute_start))::BIGINT AS backlog
FROM moves
GROUP BY topic, minute_start
