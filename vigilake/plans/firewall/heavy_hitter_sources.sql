SELECT source_ip, count(*) AS estimated_blocks, (sum(count(*)) OVER ())::BIGINT AS total_blocks
FROM firewall_events
WHERE action = 'blocked' AND source_ip IS NOT NULL
GROUP BY source_ip
QUALIFY estimated_blocks * 200 >= total_blocks
