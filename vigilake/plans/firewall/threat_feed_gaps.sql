SELECT source_ip, count(*) AS unlisted_blocks, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM firewall
WHERE action = 'blocked' AND event_time IS NOT NULL AND regexp_full_match(source_ip, '$ipv4') AND NOT EXISTS (
    FROM covering
    WHERE address = source_ip AND timezone('UTC', listed_at) <= event_time
        AND (expires_at IS NULL OR event_time < timezone('UTC', expires_at))
)
GROUP BY source_ip
HAVING unlisted_blocks >= 10
