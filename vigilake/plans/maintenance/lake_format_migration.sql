-- Every row of the nine tables as lists of its texts, numbers and times.
WITH cells AS (
    SELECT 'bronze' AS layer, topic, ["key", raw_json, topic] AS texts, ["partition", "offset"] AS numbers,
        [sent, landed] AS times
    FROM bronze
    UNION ALL
    SELECT 'silver', 'auth_logs', ["timestamp", event_type, source_ip, username, status, message], [port],
        [sent, landed]
    FROM auth
    UNION ALL
    SELECT
        'silver',
        'firewall_events',
        ["timestamp", event_type, traffic_class, action, source_ip, destination_ip, protocol, threat_level, rule_name,
            firewall_id],
        [source_port, destination_port, bytes_transferred],
        [sent, landed]
    FROM firewall
    UNION ALL
    SELECT
        'silver',
        'api_gateway_logs',
        ["timestamp", event_type, method, endpoint, client_ip, username, user_agent, request_id],
        [status, response_time_ms],
        [sent, landed]
    FROM api
    UNION ALL
    SELECT 'gold', topic, if(topic = 'auth_logs', [ip], [ip, detail]), [event_count], [window_start, window_end]
    FROM gold
), described AS (
    SELECT
        layer,
        topic,
        count(times) AS row_count,
        count(DISTINCT (texts, numbers, times)) FILTER (times IS NOT NULL) AS distinct_rows,
        coalesce(sum(list_count(texts) + list_count(numbers) + list_count(times)), 0)::BIGINT AS filled_values,
        coalesce(sum(list_sum([strlen(text) FOR text IN texts])), 0)::BIGINT AS text_bytes,
        max(list_max(times)) AS latest_time
    FROM (SELECT topic, unnest(['bronze', 'silver', 'gold']) AS layer FROM topics)
    LEFT JOIN cells USING (layer, topic)
    GROUP BY layer, topic
)
SELECT unnest(['parquet', 'orc', 'json']) AS storage_format, * FROM described
