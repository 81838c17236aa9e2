WITH RECURSIVE links AS (
    SELECT source_ip, username
    FROM auth_logs
    WHERE status = 'failed' AND source_ip IS NOT NULL AND username IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 3
),
peers AS (SELECT DISTINCT a.source_ip, b.source_ip AS peer FROM links AS a JOIN links AS b USING (username)),
reachable(source_ip, peer) AS (
    FROM peers
    UNION
    SELECT reachable.source_ip, peers.peer FROM reachable JOIN peers ON peers.source_ip = reachable.peer
),
sources AS (SELECT source_ip, min(peer) AS campaign FROM reachable GROUP BY source_ip)
SELECT source_ip, campaign, campaign_sources, campaign_usernames
FROM sources
JOIN (
    SELECT campaign, count(DISTINCT source_ip) AS campaign_sources, count(DISTINCT username) AS campaign_usernames
    FROM sources JOIN links USING (source_ip)
    GROUP BY campaign
) USING (campaign)
