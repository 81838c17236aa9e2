WITH checks AS (
    SELECT 'auth_logs' AS topic, landed, unnest([
        ('status', status, status IN ('failed', 'success')),
        ('port', port::VARCHAR, port BETWEEN 1 AND 65535)
    ]) AS checked
    FROM auth
    UNION ALL
    SELECT 'firewall_events', landed, unnest([
        ('traffic_class', traffic_class, traffic_class IN ('blocked', 'allowed', 'suspicious')),
        ('action', action, action IN ('blocked', 'dropped', 'rejected', 'allowed')),
        ('protocol', protocol, protocol IN ('TCP', 'UDP', 'ICMP')),
        ('threat_level', threat_level, threat_level IN ('low', 'medium', 'high', 'critical')),
        ('source_port', source_port::VARCHAR, source_port BETWEEN 1 AND 65535),
        ('destination_port', destination_port::VARCHAR, destination_port BETWEEN 1 AND 65535),
        ('bytes_transferred', bytes_transferred::VARCHAR, bytes_transferred >= 0)
    ])
    FROM firewall
    UNION ALL
    SELECT 'api_gateway_logs', landed, unnest([
        ('method', method, method IN ('GET', 'POST', 'PUT', 'DELETE')),
        ('status', status::VARCHAR, status BETWEEN 100 AND 599),
        ('response_time_ms', response_time_ms::VARCHAR, response_time_ms >= 0)
    ])
    FROM api
)
SELECT topic, checked[1] AS field, checked[2] AS bad_value, count(*) AS row_count, max(landed) AS last_seen
FROM checks
WHERE NOT checked[3]
GROUP BY ALL
