WITH validated AS (
    SELECT
        topic, count(message_id) AS bronze_rows, count(fault) AS malformed_rows,
        bronze_rows > 0 AND malformed_rows * 20 <= bronze_rows AS passed
    FROM topics LEFT JOIN (FROM payloads WHERE origin = 'bronze') USING (topic)
    GROUP BY topic
),
refreshed AS (
    SELECT topic, count(DISTINCT (window_start, ip, detail)) AS gold_rows, count(*) AS gold_total
    FROM bad_payloads_in_windows
    WHERE origin = 'bronze'
    GROUP BY topic
)
SELECT
    topic, bronze_rows, malformed_rows, if(passed, 'passed', 'failed') AS status,
    if(passed, coalesce(gold_rows, 0), NULL) AS gold_rows, if(passed, coalesce(gold_total, 0), NULL) AS gold_total
FROM validated LEFT JOIN refreshed USING (topic)
