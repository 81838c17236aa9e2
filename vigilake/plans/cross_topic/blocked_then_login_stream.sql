SELECT source_ip, username, login_time, count(*) AS blocked_before, max(event_time) AS last_blocked
FROM (SELECT DISTINCT source_ip, username, event_time AS login_time FROM auth WHERE status = 'success')
JOIN firewall USING (source_ip)
WHERE action = 'blocked' AND event_time BETWEEN login_time - INTERVAL 10 MINUTE AND login_time
GROUP BY ALL
