SELECT
    request_id, count(*) AS requests, count(DISTINCT client_ip) > 1 AS across_clients,
    min(first_sent) AS first_use, max(first_sent) AS last_reuse
FROM (
    SELECT request_id, client_ip, "timestamp", method, endpoint, min(sent) AS first_sent
    FROM api
    WHERE trim(request_id, '0-') <> ''
    GROUP BY ALL
)
GROUP BY request_id
HAVING requests > 1
