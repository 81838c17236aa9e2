SELECT
    username, event_time AS login_time, source_ip,
    lag(event_time) OVER in_order AS previous_login, lag(source_ip) OVER in_order AS previous_ip
FROM auth
WHERE status = 'success' AND username IS NOT NULL AND source_ip IS NOT NULL AND event_time IS NOT NULL
WINDOW in_order AS (PARTITION BY username ORDER BY event_time, source_ip)
QUALIFY login_time > previous_login + INTERVAL 3 DAY
