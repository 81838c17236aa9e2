WITH traffic AS (
    SELECT source_ip AS ip, event_time::DATE AS event_date, status = 'failed' AS is_bad FROM auth
    UNION ALL SELECT source_ip, event_time::DATE, action = 'blocked' FROM firewall
    UNION ALL SELECT client_ip, event_time::DATE, status >= 400 FROM api
),
offences AS (SELECT ip, event_time::DATE AS event_date, count(*) AS events FROM bad WHERE ip IS NOT NULL GROUP BY ALL),
thresholds(min_bad_events) AS (VALUES (1), (3), (10), (30), (100), (300)),
banned AS (
    SELECT min_bad_events AS threshold, ip, event_date + 1 AS event_date
    FROM thresholds JOIN offences ON events >= min_bad_events
),
stopped AS (FROM traffic JOIN banned USING (ip, event_date))
SELECT
    min_bad_events,
    (SELECT count(*) FROM banned WHERE threshold = min_bad_events) AS bans,
    (SELECT count(*) FROM stopped WHERE threshold = min_bad_events AND is_bad) AS bad_events_stopped,
    (SELECT count(*) FROM stopped WHERE threshold = min_bad_events AND is_bad IS NOT TRUE) AS other_events_stopped,
    (SELECT count(*) FROM stopped WHERE threshold = min_bad_events AND is_bad) / (SELECT sum(events) FROM offences)
        AS bad_share_stopped
FROM thresholds
