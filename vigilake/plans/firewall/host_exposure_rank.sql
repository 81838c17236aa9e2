WITH RECURSIVE edges AS (
    SELECT DISTINCT source_ip, destination_ip FROM firewall_events
    WHERE action = 'allowed' AND source_ip <> destination_ip
),
hosts AS (
    SELECT
        host,
        (SELECT count(*) FROM edges WHERE destination_ip = host) AS in_degree,
        (SELECT count(*) FROM edges WHERE source_ip = host) AS out_degree,
        count(*) OVER () AS size
    FROM (SELECT source_ip AS host FROM edges UNION SELECT destination_ip FROM edges)
),
scores AS (
    SELECT *, 1 / size AS score, 0 AS iteration FROM hosts
    UNION ALL
    SELECT
        host, in_degree, out_degree, size,
        0.15e0 / size + 0.85e0 * (coalesce(inflow, 0) + sum(if(out_degree = 0, score, 0)) OVER () / size),
        iteration + 1
    FROM scores
    LEFT JOIN (
        SELECT destination_ip, sum(score / out_degree) AS inflow FROM edges JOIN scores ON host = source_ip GROUP BY ALL
    ) ON destination_ip = host
    WHERE iteration < 20
)
SELECT host, in_degree, out_degree, score
FROM scores
WHERE iteration = 20
