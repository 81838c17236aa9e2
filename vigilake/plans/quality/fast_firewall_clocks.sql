SELECT
    firewall_id, sent::DATE AS sent_date, count(*) AS events, count(*) FILTER (event_time > sent) AS early_events,
    max(epoch_us(event_time) - epoch_us(sent)) / 1e6 AS max_lead_seconds
FROM firewall
WHERE event_time IS NOT NULL
GROUP BY ALL
HAVING early_events > 0
