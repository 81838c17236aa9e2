WITH failing AS (
    SELECT
        endpoint, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
        count(*) AS requests, count(*) FILTER (status >= 500) AS errors
    FROM (SELECT *, $window_start FROM api WHERE event_time IS NOT NULL AND endpoint IS NOT NULL)
    GROUP BY ALL
    HAVING errors >= 5 AND errors * 4 >= requests
),
marked AS (
    SELECT *, window_start > lag(window_end) OVER (PARTITION BY endpoint ORDER BY window_start) AS follows_gap
    FROM failing
)
SELECT
    endpoint, min(window_start) AS outage_start, max(window_end) AS outage_end,
    max(errors) AS peak_errors, max(errors / requests) AS peak_error_rate
FROM (SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY endpoint ORDER BY window_start) AS outage FROM marked)
GROUP BY endpoint, outage
