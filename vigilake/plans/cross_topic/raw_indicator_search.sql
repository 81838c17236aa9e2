SELECT indicator, topic, count(*) AS row_count, min(sent) AS first_seen, max(sent) AS last_seen
FROM (SELECT topic, sent, unnest(list_distinct(regexp_split_to_array(raw_json, '[^0-9.]+'))) AS indicator FROM bronze)
WHERE indicator <> '' AND indicator || '/32' IN (SELECT cidr FROM threat_ranges)
GROUP BY ALL
