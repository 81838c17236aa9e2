SELECT
    topic, "partition", count(*) AS row_count, min("offset") AS min_offset, max("offset") AS max_offset,
    max_offset - min_offset + 1 - count(DISTINCT "offset") AS missing_offsets,
    count(*) - count(DISTINCT "offset") AS repeated_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share
FROM bronze
GROUP BY topic, "partition"
