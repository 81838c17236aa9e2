SELECT
    login.source_ip, login.username, login_time, count(*) AS failures,
    count(*) FILTER (auth.username = login.username) AS same_user_failures, min(event_time) AS first_failure
FROM (SELECT DISTINCT source_ip, username, event_time AS login_time FROM auth WHERE status = 'success') AS login
JOIN auth ON auth.source_ip = login.source_ip
    AND event_time >= login_time - INTERVAL 10 MINUTE AND event_time < login_time
WHERE status = 'failed'
GROUP BY ALL
HAVING count(*) >= 5
