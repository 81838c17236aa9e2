SELECT
    window_start, window_start + INTERVAL 5 MINUTE AS window_end, destination_ip,
    count(DISTINCT source_ip) AS sources, count(*) AS connections,
    count(*) FILTER (action = 'blocked') AS blocked_connections,
    sum(greatest(bytes_transferred, 0))::BIGINT AS total_bytes
FROM (SELECT *, $window_start FROM firewall WHERE destination_ip IS NOT NULL AND event_time IS NOT NULL)
GROUP BY window_start, destination_ip
HAVING sources >= 20
