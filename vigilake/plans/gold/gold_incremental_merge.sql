SELECT
    window_start, window_start + INTERVAL 5 MINUTE AS window_end, ip AS source_ip, count(*) AS failed_attempts,
    min(landed)::DATE AS first_merged, max(landed)::DATE AS last_merged
FROM bad_in_windows
WHERE topic = 'auth_logs'
GROUP BY ALL
