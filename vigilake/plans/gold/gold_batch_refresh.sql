SELECT topic, window_start, window_end, ip, detail, event_count
FROM gold
