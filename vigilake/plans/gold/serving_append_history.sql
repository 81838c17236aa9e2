WITH batches AS (
    SELECT DISTINCT greatest(landed::DATE, (SELECT max(landed)::DATE - 2 FROM auth)) AS through FROM auth
),
appended AS (
    SELECT through, window_start, ip AS source_ip, count(*) AS failed_attempts
    FROM batches JOIN bad_in_windows ON landed::DATE <= through
    WHERE topic = 'auth_logs'
    GROUP BY ALL
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, source_ip, failed_attempts, count(*) AS copies
FROM appended
GROUP BY ALL
