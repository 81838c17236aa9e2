SELECT
    sent AS kafka_timestamp, landed AS ingestion_timestamp, "timestamp",
    fields['event_type'] AS event_type, fields['traffic_class'] AS traffic_class, fields['action'] AS action,
    fields['source_ip'] AS source_ip, fields['source_port']::INTEGER AS source_port,
    fields['destination_ip'] AS destination_ip, fields['destination_port']::INTEGER AS destination_port,
    fields['protocol'] AS protocol, fields['threat_level'] AS threat_level,
    fields['bytes_transferred']::BIGINT AS bytes_transferred,
    fields['rule_name'] AS rule_name, fields['firewall_id'] AS firewall_id
FROM payloads
WHERE origin = 'bronze' AND topic = 'firewall_events'
