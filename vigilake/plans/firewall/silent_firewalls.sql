SELECT
    firewall_id, event_time AS silent_from,
    coalesce(lead(event_time) OVER in_order, max(event_time) OVER ()) AS silent_until,
    lead(event_time) OVER in_order IS NULL AS ongoing
FROM (SELECT DISTINCT firewall_id, event_time FROM firewall)
WHERE firewall_id IS NOT NULL AND event_time IS NOT NULL
WINDOW in_order AS (PARTITION BY firewall_id ORDER BY event_time)
QUALIFY silent_until > silent_from + INTERVAL 30 MINUTE
