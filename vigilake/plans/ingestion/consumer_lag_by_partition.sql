SELECT
    topic, "partition", landed_offset, max("offset") AS broker_offset,
    if(broker_offset < landed_offset, 0, broker_offset - landed_offset) AS offset_lag,
    count("offset") FILTER (landed_offset IS NULL OR "offset" > landed_offset) AS waiting_records,
    min(sent) FILTER (landed_offset IS NULL OR "offset" > landed_offset) AS oldest_waiting
FROM wire
FULL JOIN (SELECT topic, "partition", max("offset") AS landed_offset FROM bronze GROUP BY ALL)
    USING (topic, "partition")
GROUP BY topic, "partition", landed_offset
