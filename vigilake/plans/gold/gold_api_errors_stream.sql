SELECT window_start, window_end, ip AS client_ip, detail AS endpoint, event_count AS error_count
FROM gold
WHERE topic = 'api_gateway_logs'
