SELECT
    window_start, window_start + INTERVAL 5 MINUTE AS window_end, source_ip,
    count(DISTINCT destination_port) AS ports, count(DISTINCT destination_ip) AS hosts,
    CASE WHEN ports >= 10 AND hosts >= 10 THEN 'both' WHEN ports >= 10 THEN 'ports' ELSE 'hosts' END AS scan_kind,
    count(*) AS connections, count(*) FILTER (action = 'allowed') AS allowed_connections
FROM (SELECT *, $window_start FROM firewall WHERE source_ip IS NOT NULL AND event_time IS NOT NULL)
GROUP BY window_start, source_ip
HAVING ports >= 10 OR hosts >= 10
