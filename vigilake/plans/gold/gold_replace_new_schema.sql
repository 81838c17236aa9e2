SELECT
    time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
    time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS window_end,
    source_ip, protocol,
    count(*) AS blocked_connections, sum(greatest(bytes_transferred, 0))::BIGINT AS blocked_bytes
FROM firewall
WHERE action = 'blocked' AND event_time IS NOT NULL
GROUP BY ALL
