WITH debuts AS (SELECT topic, ip, min(event_time)::DATE AS first_date FROM bad WHERE ip IS NOT NULL GROUP BY topic, ip),
cohorts AS (SELECT topic, first_date, count(*) AS cohort_size FROM debuts GROUP BY ALL)
SELECT
    topic, first_date, (event_time::DATE - first_date)::INTEGER AS days_later, count(DISTINCT ip) AS addresses,
    count(DISTINCT ip) / max(cohort_size) AS share
FROM bad JOIN debuts USING (topic, ip) JOIN cohorts USING (topic, first_date)
GROUP BY topic, first_date, days_later
