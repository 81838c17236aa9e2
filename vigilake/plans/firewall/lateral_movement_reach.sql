WITH RECURSIVE inbound AS (
    FROM firewall WHERE action = 'allowed' AND destination_ip LIKE '10.%' AND event_time IS NOT NULL
),
chains(host, ends_at, hops) AS (
    SELECT destination_ip, event_time, 1 FROM inbound WHERE source_ip NOT LIKE '10.%' AND threat_level = 'critical'
    UNION
    SELECT destination_ip, event_time, hops + 1 FROM chains JOIN inbound ON source_ip = host AND event_time > ends_at
)
SELECT host, min(ends_at) AS reached_at, min(hops) AS min_hops
FROM chains
GROUP BY host
