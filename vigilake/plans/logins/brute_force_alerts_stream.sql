WITH RECURSIVE alarming AS (
    SELECT DISTINCT
        source_ip, landed,
        count(*) OVER (PARTITION BY source_ip ORDER BY epoch_us(landed) RANGE 299999999 PRECEDING) AS recent
    FROM auth
    WHERE status = 'failed' AND source_ip IS NOT NULL
    QUALIFY recent >= 10
),
alerts(source_ip, alert_time, recent_failures, alert_number) AS (
    SELECT source_ip, min(landed), arg_min(recent, landed), 1::BIGINT FROM alarming GROUP BY source_ip
    UNION ALL
    SELECT source_ip, min(landed), arg_min(recent, landed), alert_number + 1
    FROM alerts JOIN alarming USING (source_ip)
    WHERE landed >= alert_time + INTERVAL 30 MINUTE
    GROUP BY source_ip, alert_number
)
FROM alerts
