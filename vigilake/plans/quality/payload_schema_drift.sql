SELECT
    topic, field,
    CASE
        WHEN literal = 'null' THEN 'null'
        WHEN literal IN ('true', 'false') THEN 'boolean'
        WHEN literal LIKE '"%' THEN 'string'
        WHEN literal LIKE '{%' THEN 'object'
        WHEN literal LIKE '[%' THEN 'array'
        WHEN regexp_full_match(literal, '-?\d+') THEN 'integer'
        ELSE 'number'
    END AS json_type,
    kind IS NOT NULL AS declared, count(*) AS row_count, min(sent) AS first_seen, max(sent) AS last_seen
FROM members LEFT JOIN payload_fields USING (topic, field)
WHERE origin = 'bronze'
GROUP BY ALL
