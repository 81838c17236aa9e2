WITH levels(threat_level, severity) AS (VALUES ('low', 1), ('medium', 2), ('high', 3), ('critical', 4))
SELECT
    firewall_id, rule_name, count(*) AS allowed_connections, count(*) FILTER (is_leak) AS leaks,
    leaks / allowed_connections AS leak_share, count(DISTINCT source_ip) FILTER (is_leak) AS leak_sources,
    arg_max(threat_level, severity) FILTER (is_leak) AS worst_level
FROM (SELECT *, traffic_class IN ('blocked', 'suspicious') AS is_leak FROM firewall_events WHERE action = 'allowed')
LEFT JOIN levels USING (threat_level)
GROUP BY firewall_id, rule_name
HAVING leaks > 0
