WITH lists AS (
    SELECT source_ip, list(DISTINCT username) AS guessed
    FROM auth_logs
    WHERE status = 'failed' AND username IS NOT NULL
    GROUP BY source_ip
    HAVING len(guessed) >= 10
),
pairs AS (
    SELECT
        a.source_ip AS source_a, b.source_ip AS source_b, len(list_intersect(a.guessed, b.guessed)) AS shared_names,
        len(a.guessed) + len(b.guessed) AS both_sizes
    FROM lists AS a JOIN lists AS b ON a.source_ip < b.source_ip
)
SELECT source_a, source_b, shared_names, shared_names / (both_sizes - shared_names) AS similarity
FROM pairs
WHERE shared_names * 5 >= (both_sizes - shared_names) * 3
