SELECT
    topic, "partition", "offset" + 1 AS first_missing, lead("offset") OVER in_order - 1 AS last_missing,
    last_missing - first_missing + 1 AS missing_offsets, sent AS sent_before, lead(sent) OVER in_order AS sent_after
FROM (SELECT topic, "partition", "offset", min(sent) AS sent FROM bronze GROUP BY ALL)
WINDOW in_order AS (PARTITION BY topic, "partition" ORDER BY "offset")
QUALIFY missing_offsets > 0
