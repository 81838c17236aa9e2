WITH commits AS (
    SELECT *, timezone('UTC', committed_at)::DATE AS action_date FROM file_actions WHERE action IN ('add', 'remove')
),
states AS (
    SELECT
        layer, topic, path, commit_date,
        first(action ORDER BY committed_at DESC, action) = 'add' AS is_live,
        coalesce(first(action ORDER BY committed_at DESC, action) FILTER (action_date < commit_date) = 'add', false)
            AS was_live,
        bool_or(action = 'add' AND action_date = commit_date) AS was_added
    FROM (SELECT DISTINCT layer, topic, action_date AS commit_date FROM commits) JOIN commits USING (layer, topic)
    WHERE action_date <= commit_date
    GROUP BY layer, topic, path, commit_date
)
SELECT
    layer, topic, commit_date,
    count(*) FILTER (is_live AND NOT was_live) AS gained_files,
    count(*) FILTER (was_live AND NOT is_live) AS dropped_files,
    count(*) FILTER (was_added AND NOT is_live AND NOT was_live) AS short_lived_files,
    count(*) FILTER (is_live) AS live_files
FROM states
GROUP BY ALL
