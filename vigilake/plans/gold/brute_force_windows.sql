SELECT window_start, window_end, ip AS source_ip, event_count AS failed_attempts
FROM gold
WHERE topic = 'auth_logs'
