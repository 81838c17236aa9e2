WITH logins AS (
    SELECT username, source_ip, event_time FROM auth WHERE status = 'success' AND source_ip IS NOT NULL
),
debuts AS (SELECT username, source_ip, min(event_time) AS first_login FROM logins GROUP BY ALL)
SELECT
    debuts.username, debuts.source_ip, first_login, count(DISTINCT logins.source_ip) AS known_sources,
    max(event_time) AS previous_login,
    first(logins.source_ip ORDER BY event_time DESC, logins.source_ip) AS previous_ip
FROM debuts JOIN logins ON logins.username = debuts.username AND event_time < first_login
GROUP BY ALL
