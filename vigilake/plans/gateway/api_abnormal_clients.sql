SELECT
    window_start, window_end, ip AS client_ip, detail AS endpoint, event_count AS error_count,
    avg(event_count) OVER (PARTITION BY detail) AS endpoint_mean,
    stddev_pop(event_count) OVER (PARTITION BY detail) AS endpoint_stddev,
    (event_count - endpoint_mean) / nullif(endpoint_stddev, 0) AS z_score
FROM gold
WHERE topic = 'api_gateway_logs' AND ip IS NOT NULL AND detail IS NOT NULL
QUALIFY z_score > 3 + 1e-9
