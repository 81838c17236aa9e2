WITH runs(run, sent_before) AS (
    VALUES (1, (SELECT max(sent)::DATE::TIMESTAMP FROM wire)), (2, 'infinity'::TIMESTAMP), (3, 'infinity'::TIMESTAMP)
)
SELECT run, topic, records AS bronze_rows, records AS silver_rows, gold_rows, gold_total
FROM runs, topics,
    (SELECT count(*) AS records FROM wire WHERE wire.topic = topics.topic AND sent < sent_before),
    (
        SELECT count(DISTINCT (window_start, ip, detail)) AS gold_rows, count(*) AS gold_total
        FROM bad_payloads_in_windows AS counted
        WHERE origin = 'wire' AND counted.topic = topics.topic AND sent < sent_before
    )
