-- Views that the statements beside the queries build on. Timestamps are UTC wall-clock times throughout.
WITH topics(topic) AS (VALUES ('auth_logs'), ('firewall_events'), ('api_gateway_logs')),

declared(topic, field, kind) AS (
    SELECT 'auth_logs', column_name, column_type FROM (DESCRIBE auth_logs)
    UNION ALL SELECT 'firewall_events', column_name, column_type FROM (DESCRIBE firewall_events)
    UNION ALL SELECT 'api_gateway_logs', column_name, column_type FROM (DESCRIBE api_gateway_logs)
),
payload_fields AS (SELECT * FROM declared WHERE field NOT IN ('kafka_timestamp', 'ingestion_timestamp')),

wire AS (SELECT *, timezone('UTC', "timestamp") AS sent FROM wire_records),
bronze AS (
    SELECT *, timezone('UTC', kafka_timestamp) AS sent, timezone('UTC', ingestion_timestamp) AS landed
    FROM bronze_records
),

-- Silver rows with their event time, which is null if `timestamp` is unreadable.
auth AS (SELECT *, $arrival, $event_time FROM auth_logs),
firewall AS (SELECT *, $arrival, $event_time FROM firewall_events),
api AS (SELECT *, $arrival, $event_time FROM api_gateway_logs),

bad AS (
    SELECT * FROM (
        SELECT 'auth_logs' AS topic, source_ip AS ip, NULL::VARCHAR AS detail, event_time, landed
        FROM auth WHERE status = 'failed'
        UNION ALL
        SELECT 'firewall_events', source_ip, threat_level, event_time, landed FROM firewall WHERE action = 'blocked'
        UNION ALL
        SELECT 'api_gateway_logs', client_ip, endpoint, event_time, landed FROM api WHERE status >= 400
    )
    WHERE event_time IS NOT NULL
),
bad_in_windows AS (SELECT *, $window_start FROM bad),
gold AS (
    SELECT topic, window_start, window_start + INTERVAL 5 MINUTE AS window_end, ip, detail, count(*) AS event_count
    FROM bad_in_windows
    GROUP BY ALL
),

-- Raw messages with the JSON object that they begin with, and that object's top-level members.
messages AS MATERIALIZED (
    SELECT
        row_number() OVER () AS message_id,
        *,
        regexp_extract(raw_json, '^[ \t\r\n]*(\{(?:$flat|\{(?:$flat|\{(?:$flat)*\})*\})*\})', 1) AS braces,
        CASE WHEN json_valid(braces) THEN braces END AS object
    FROM (
        SELECT 'bronze' AS origin, topic, "partition", "offset", sent, landed, raw_json FROM bronze
        UNION ALL
        SELECT 'wire', topic, "partition", "offset", sent, NULL, decode("value", 'replace') FROM wire
    )
    WHERE topic IN (FROM topics)
),
members AS (
    SELECT message_id, origin, topic, sent, m.key AS field, m.value::VARCHAR AS literal, m.value ->> '$$' AS content
    FROM messages, json_each(object) AS m
    QUALIFY m.id = max(m.id) OVER (PARTITION BY message_id, m.key)
),
typed_members AS (
    SELECT
        *,
        kind <> 'VARCHAR' AND literal <> 'null' AND NOT (
            regexp_full_match(literal, '-?\d+')
            AND if(kind = 'INTEGER', try_cast(literal AS INTEGER), try_cast(literal AS BIGINT)) IS NOT NULL
        ) AS is_mistyped
    FROM members JOIN payload_fields USING (topic, field)
),
payloads AS (
    SELECT *, $event_time FROM (
        SELECT
            messages.*,
            fields,
            fields['timestamp'] AS "timestamp",
            CASE
                WHEN raw_json IS NULL OR regexp_full_match(raw_json, '[ \t\r\n]*') THEN 'empty'
                WHEN object IS NULL THEN 'not_an_object'
                WHEN has_mistyped THEN 'wrong_type'
            END AS fault
        FROM messages
        LEFT JOIN (
            SELECT
                message_id,
                map(list(field), list(if(is_mistyped, NULL, content))) AS fields,
                bool_or(is_mistyped) AS has_mistyped
            FROM typed_members
            GROUP BY message_id
        ) USING (message_id)
    )
),
bad_payloads_in_windows AS (
    SELECT
        origin,
        topic,
        sent,
        coalesce(fields['source_ip'], fields['client_ip']) AS ip,
        coalesce(fields['threat_level'], fields['endpoint']) AS detail,
        $window_start
    FROM payloads
    WHERE event_time IS NOT NULL AND CASE topic
        WHEN 'auth_logs' THEN fields['status'] = 'failed'
        WHEN 'firewall_events' THEN fields['action'] = 'blocked'
        ELSE try_cast(fields['status'] AS INTEGER) >= 400
    END
),

-- Every file that is listed or logged.
live_files AS (
    SELECT DISTINCT layer, topic, path
    FROM file_actions AS added
    WHERE action = 'add' AND NOT EXISTS (
        FROM file_actions AS later
        WHERE (later.layer, later.topic, later.path) = (added.layer, added.topic, added.path)
            AND later.action = 'remove' AND later.committed_at > added.committed_at
    )
),
files AS (
    SELECT layer, topic, path, size_bytes, modified_at, live_files.path IS NOT NULL AS is_live
    FROM (SELECT layer, topic, path FROM lake_files UNION SELECT layer, topic, path FROM file_actions)
    LEFT JOIN lake_files USING (layer, topic, path)
    LEFT JOIN live_files USING (layer, topic, path)
),

-- IPv4 addresses as strings of bits, and the listings whose network holds each.
address_bits AS (
    SELECT
        address,
        array_to_string([lpad(bin(try_cast(octet AS INTEGER)), 8, '0') FOR octet IN string_split(address, '.')], '')
            AS bits
    FROM (SELECT source_ip AS address FROM firewall_events UNION SELECT split_part(cidr, '/', 1) FROM threat_ranges)
    WHERE regexp_full_match(address, '$ipv4')
),
networks AS (
    SELECT threat_ranges.*, left(bits, try_cast(split_part(cidr, '/', 2) AS INTEGER)) AS prefix
    FROM threat_ranges JOIN address_bits ON address = split_part(cidr, '/', 1)
    WHERE regexp_full_match(cidr, '$ipv4/(\d|[12]\d|3[0-2])')
),
covering AS (SELECT address, networks.* FROM address_bits JOIN networks ON starts_with(bits, prefix))
