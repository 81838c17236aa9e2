SELECT topic, window_start, window_start + INTERVAL 5 MINUTE AS window_end, ip, detail, count(*) AS event_count
FROM bad_payloads_in_windows
WHERE origin = 'wire'
GROUP BY ALL
