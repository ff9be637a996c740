WITH marked AS (
    SELECT id, repo_name = 'zuvreliq/drakoth' AS by_repo, actor_login = 'zuvreliq' AS by_actor,
           created_at >= TIMESTAMPTZ '2015-06-01 00:00:00Z'
               AND created_at < TIMESTAMPTZ '2015-10-01 00:00:00Z' AS by_time
    FROM loadable_pushes
)
SELECT 'time' AS lookup, count(*) AS cnt, min(id) AS min_id, max(id) AS max_id
FROM marked WHERE by_time
UNION ALL SELECT 'repo', count(*), min(id), max(id) FROM marked WHERE by_repo
UNION ALL SELECT 'actor', count(*), min(id), max(id) FROM marked WHERE by_actor
UNION ALL SELECT 'all', count(*), min(id), max(id)
FROM marked WHERE by_time AND by_repo AND by_actor
