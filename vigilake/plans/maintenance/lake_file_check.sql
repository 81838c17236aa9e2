SELECT
    layer, topic,
    count(*) FILTER (is_live) AS live_files,
    count(*) FILTER (is_live AND size_bytes IS NULL) AS missing_files,
    count(*) FILTER (is_live AND size_bytes <= 0) AS empty_files,
    coalesce(sum(size_bytes) FILTER (is_live), 0)::BIGINT AS live_bytes,
    count(size_bytes) FILTER (NOT is_live) AS stale_files,
    coalesce(sum(size_bytes) FILTER (NOT is_live), 0)::BIGINT AS stale_bytes,
    if(bool_or(is_live) AND missing_files + empty_files = 0, 'passed', 'failed') AS status
FROM files
GROUP BY layer, topic
