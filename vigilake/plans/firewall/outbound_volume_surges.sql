WITH transfers AS (
    SELECT source_ip, event_time::DATE AS event_date, destination_ip, sum(bytes_transferred) AS volume
    FROM firewall
    WHERE action = 'allowed' AND source_ip LIKE '10.%' AND destination_ip NOT LIKE '10.%'
        AND bytes_transferred > 0 AND event_time IS NOT NULL
    GROUP BY ALL
),
days AS (
    SELECT
        source_ip, event_date, sum(volume)::BIGINT AS sent_bytes,
        (
            SELECT coalesce(sum(earlier.volume), 0)::BIGINT
            FROM transfers AS earlier
            WHERE earlier.source_ip = transfers.source_ip AND transfers.event_date - earlier.event_date BETWEEN 1 AND 7
        ) AS previous_week_bytes,
        first(destination_ip ORDER BY volume DESC, destination_ip) AS top_destination
    FROM transfers
    GROUP BY source_ip, event_date
)
FROM days
WHERE sent_bytes >= 1000000 AND sent_bytes > previous_week_bytes
