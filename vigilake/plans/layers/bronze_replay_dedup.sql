SELECT
    "key", raw_json, topic, "partition", "offset", sent AS kafka_timestamp, landed AS ingestion_timestamp,
    count(*) OVER record AS landings
FROM bronze
WINDOW record AS (PARTITION BY topic, "partition", "offset")
QUALIFY row_number() OVER (record ORDER BY landed) = 1
