WITH refresh AS (
    SELECT date_trunc('day', max(landed)) AS refreshed_at
    FROM (SELECT landed FROM auth UNION ALL SELECT landed FROM firewall UNION ALL SELECT landed FROM api)
),
windows AS (
    SELECT topic, window_start, ip, detail, count(*) AS expected, count(*) FILTER (landed < (FROM refresh)) AS published
    FROM bad_in_windows
    GROUP BY topic, window_start, ip, detail
)
SELECT
    topic, window_start::DATE AS window_date, count(*) AS expected_rows,
    count(*) FILTER (published = 0) AS missing_rows, 0::BIGINT AS surplus_rows,
    count(*) FILTER (published NOT IN (0, expected)) AS miscounted_rows, 0::BIGINT AS repeated_rows,
    bool_and(published = expected) AS is_exact
FROM windows
GROUP BY topic, window_date
