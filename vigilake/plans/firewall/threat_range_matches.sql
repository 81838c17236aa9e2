WITH matches AS (
    SELECT *
    FROM (SELECT row_number() OVER () AS connection_id, * FROM firewall) JOIN covering ON address = source_ip
    WHERE timezone('UTC', listed_at) <= event_time AND (expires_at IS NULL OR event_time < timezone('UTC', expires_at))
    QUALIFY 1 = row_number() OVER (
        PARTITION BY connection_id ORDER BY length(prefix) DESC, confidence DESC NULLS LAST, range_id
    )
)
SELECT
    source_ip, range_id, cidr, category, count(*) AS connections,
    count(*) FILTER (action = 'allowed') AS allowed_connections, max(event_time) AS last_seen
FROM matches
GROUP BY ALL
