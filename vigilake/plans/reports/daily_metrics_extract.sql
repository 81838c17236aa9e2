SELECT
    topic,
    coalesce(sum(event_count), 0)::BIGINT AS total,
    (SELECT count(*) FROM bad WHERE bad.topic = topics.topic) AS bad_events,
    if(count(event_count) = 0, 'None', first(ip ORDER BY event_count DESC, window_start, ip NULLS LAST)) AS top_ip
FROM topics LEFT JOIN gold USING (topic)
GROUP BY topic
