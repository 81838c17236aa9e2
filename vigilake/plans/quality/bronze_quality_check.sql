SELECT
    topic, date_trunc('hour', landed) AS hour_start, count(*) AS row_count, count(fault) AS malformed_rows,
    count(fault) / count(*) AS malformed_ratio, if(count(fault) * 20 <= count(*), 'passed', 'failed') AS status
FROM payloads
WHERE origin = 'bronze'
GROUP BY ALL
