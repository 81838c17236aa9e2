SELECT
    sent AS kafka_timestamp, landed AS ingestion_timestamp, "timestamp",
    fields['event_type'] AS event_type, fields['source_ip'] AS source_ip, fields['username'] AS username,
    fields['status'] AS status, fields['port']::INTEGER AS port, fields['message'] AS message
FROM payloads
WHERE origin = 'bronze' AND topic = 'auth_logs'
