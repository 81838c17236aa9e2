WITH all_rows(topic, content) AS (
    SELECT 'auth_logs', to_json(auth_logs) FROM auth_logs
    UNION ALL SELECT 'firewall_events', to_json(firewall_events) FROM firewall_events
    UNION ALL SELECT 'api_gateway_logs', to_json(api_gateway_logs) FROM api_gateway_logs
),
cells AS (
    SELECT
        topic, field, content, content ->> field AS cell,
        if(kind = 'VARCHAR', length(cell), try_cast(cell AS BIGINT)) AS magnitude
    FROM payload_fields LEFT JOIN all_rows USING (topic)
)
SELECT
    topic, field, count(content) AS row_count, count(content) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count, min(magnitude) AS min_value, max(magnitude) AS max_value
FROM cells
GROUP BY ALL
