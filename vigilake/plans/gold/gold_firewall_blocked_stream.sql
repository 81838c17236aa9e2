SELECT window_start, window_end, ip AS source_ip, detail AS threat_level, event_count AS blocked_connections
FROM gold
WHERE topic = 'firewall_events'
