SELECT
    date_trunc('hour', event_time) AS hour_start, endpoint, count(*) AS requests,
    count(*) FILTER (status BETWEEN 400 AND 499) AS client_errors, count(*) FILTER (status >= 500) AS server_errors,
    (client_errors + server_errors) / requests AS error_rate, count(DISTINCT client_ip) AS client_count,
    avg(response_time_ms) FILTER (response_time_ms >= 0) AS avg_response_ms,
    max(response_time_ms) FILTER (response_time_ms >= 0) AS max_response_ms
FROM api
WHERE event_time IS NOT NULL
GROUP BY hour_start, endpoint
