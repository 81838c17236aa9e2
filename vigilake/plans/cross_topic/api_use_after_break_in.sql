WITH accounts AS (
    SELECT username, min(event_time) AS broken_into_at
    FROM auth AS login
    WHERE status = 'success' AND 5 <= (
        SELECT count(*)
        FROM auth AS failure
        WHERE failure.status = 'failed' AND failure.source_ip = login.source_ip
            AND failure.event_time >= login.event_time - INTERVAL 10 MINUTE AND failure.event_time < login.event_time
    )
    GROUP BY username
),
requests AS (
    SELECT *, min(event_time) OVER (PARTITION BY username, client_ip) > broken_into_at AS is_new
    FROM api JOIN accounts USING (username)
    WHERE status BETWEEN 200 AND 299 AND client_ip IS NOT NULL
)
SELECT
    username, broken_into_at, count(*) AS requests, count(DISTINCT client_ip) AS clients,
    count(DISTINCT client_ip) FILTER (is_new) AS new_clients, count(*) FILTER (is_new) AS new_client_requests,
    max(event_time) AS last_request
FROM requests
WHERE event_time > broken_into_at
GROUP BY ALL
