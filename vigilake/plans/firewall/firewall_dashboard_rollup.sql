SELECT
    date_trunc('hour', event_time) AS hour_start, dimension, label, count(*) AS connections,
    count(*) FILTER (action = 'blocked') AS blocked_connections,
    sum(greatest(bytes_transferred, 0))::BIGINT AS total_bytes, count(DISTINCT source_ip) AS sources
FROM (
    SELECT
        *,
        unnest(['all', 'action', 'threat_level', 'protocol', 'firewall_id']) AS dimension,
        unnest([NULL, action, threat_level, protocol, firewall_id]) AS label
    FROM firewall
    WHERE event_time IS NOT NULL
)
GROUP BY ALL
