WITH dates AS (
    SELECT unnest([last_date - 1, last_date]) AS report_date
    FROM (
        SELECT coalesce(max(landed), timezone('UTC', now()))::DATE AS last_date
        FROM (SELECT landed FROM auth UNION ALL SELECT landed FROM firewall UNION ALL SELECT landed FROM api)
    )
),
counts AS (
    SELECT topic, report_date, window_start, ip, detail, count(*) AS events
    FROM dates JOIN bad_in_windows ON landed::DATE <= report_date
    GROUP BY ALL
)
SELECT
    topic, report_date, coalesce(sum(events), 0)::BIGINT AS total,
    if(count(events) = 0, 'None', first(ip ORDER BY events DESC, window_start, ip NULLS LAST)) AS top_ip
FROM (FROM topics, dates) LEFT JOIN counts USING (topic, report_date)
GROUP BY topic, report_date
