WITH recovered AS (
    SELECT
        message_id,
        max(content) FILTER (field = 'status' AND regexp_full_match(literal, '"\d{3}"')) AS quoted_status,
        max(content) FILTER (field = 'schema_rev' AND regexp_full_match(literal, '-?\d+')) AS schema_rev,
        max(content) FILTER (field = 'site') AS site
    FROM members
    GROUP BY message_id
)
SELECT
    sent AS kafka_timestamp, landed AS ingestion_timestamp, "timestamp",
    fields['event_type'] AS event_type, fields['method'] AS method, fields['endpoint'] AS endpoint,
    coalesce(fields['status'], quoted_status)::INTEGER AS status,
    fields['client_ip'] AS client_ip, fields['username'] AS username,
    fields['response_time_ms']::INTEGER AS response_time_ms,
    fields['user_agent'] AS user_agent, fields['request_id'] AS request_id,
    try_cast(schema_rev AS INTEGER) AS schema_rev, site
FROM payloads LEFT JOIN recovered USING (message_id)
WHERE origin = 'bronze' AND topic = 'api_gateway_logs'
