WITH counted AS (
    SELECT 'auth_logs' AS topic, * FROM auth WHERE status = 'failed'
    UNION ALL BY NAME SELECT 'firewall_events' AS topic, * FROM firewall WHERE action = 'blocked'
    UNION ALL BY NAME SELECT 'api_gateway_logs' AS topic, * FROM api WHERE status >= 400
),
different AS (
    SELECT * EXCLUDE (kafka_timestamp, ingestion_timestamp, sent, landed), count(*) AS copies
    FROM counted
    WHERE event_time IS NOT NULL
    GROUP BY ALL
)
SELECT
    topic, event_time::DATE AS event_date, sum(copies)::BIGINT AS bad_events,
    sum(copies - 1)::BIGINT AS repeated_events, max(copies) AS most_copies, avg(copies) AS inflation
FROM different
GROUP BY ALL
