SELECT
    topic, "partition", "offset", landed AS ingestion_timestamp, raw_json, coalesce(fault, 'no_event_time') AS reason
FROM payloads
WHERE origin = 'bronze' AND (fault IS NOT NULL OR event_time IS NULL)
