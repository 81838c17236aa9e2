WITH blocked AS (SELECT source_ip, min(event_time) AS first_blocked FROM firewall WHERE action = 'blocked' GROUP BY ALL),
guessed AS (
    SELECT source_ip, first_blocked, min(event_time) AS first_failure
    FROM blocked JOIN auth USING (source_ip)
    WHERE status = 'failed' AND event_time > first_blocked
    GROUP BY ALL
)
SELECT source_ip, first_blocked, first_failure, min(event_time) AS first_login, count(DISTINCT username) AS accounts
FROM guessed JOIN auth USING (source_ip)
WHERE status = 'success' AND event_time > first_failure
GROUP BY ALL
