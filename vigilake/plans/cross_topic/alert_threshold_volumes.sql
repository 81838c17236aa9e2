SELECT topic, window_start::DATE AS window_date, min_count, count(*) AS windows, count(DISTINCT ip) AS addresses
FROM (SELECT *, unnest([1, 2, 3, 5, 10, 20, 50, 100]) AS min_count FROM gold)
WHERE ip IS NOT NULL AND event_count >= min_count
GROUP BY ALL
