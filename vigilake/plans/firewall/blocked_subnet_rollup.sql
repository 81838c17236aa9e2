SELECT
    array_to_string(string_split(source_ip, '.')[:octets], '.') || repeat('.0', 4 - octets) || '/' || octets * 8
        AS network,
    octets * 8 AS prefix_length,
    count(*) FILTER (action = 'blocked') AS blocked_connections,
    count(DISTINCT source_ip) FILTER (action = 'blocked') AS blocked_sources,
    count(*) FILTER (action = 'allowed') AS allowed_connections
FROM (SELECT *, unnest([1, 2, 3]) AS octets FROM firewall_events WHERE regexp_full_match(source_ip, '$ipv4'))
GROUP BY network, prefix_length
HAVING blocked_connections > 0
