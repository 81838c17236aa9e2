SELECT
    topic, event_time::DATE AS event_date, count(*) AS bad_events,
    count(*) FILTER (landed >= event_time::DATE + INTERVAL 1 DAY) AS missed_at_midnight,
    missed_at_midnight / bad_events AS missed_share, max(landed) AS last_landed
FROM bad
GROUP BY topic, event_date
