WITH removals AS (
    SELECT layer, topic, path, max(committed_at) AS removed_at FROM file_actions WHERE action = 'remove' GROUP BY ALL
)
SELECT
    path, layer, topic, size_bytes, if(removed_at IS NULL, 'orphan', 'removed') AS reason,
    timezone('UTC', greatest(modified_at, removed_at)) AS unused_since
FROM files LEFT JOIN removals USING (layer, topic, path)
WHERE layer IN ('bronze', 'silver') AND NOT is_live AND modified_at IS NOT NULL
    AND unused_since < (SELECT timezone('UTC', max(modified_at)) FROM lake_files) - INTERVAL 168 HOUR
