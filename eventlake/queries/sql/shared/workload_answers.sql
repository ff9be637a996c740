-- The answers of the seven standard queries.
WITH rankings AS (
    SELECT query_name, label, count(*) AS cnt
    FROM (
        SELECT 'stat' AS query_name, repo_name AS label FROM push
        UNION ALL SELECT 'stat-large', lower(hex(before)) FROM push
        UNION ALL SELECT 'stat-time-limit', repo_name FROM push
        WHERE created_at >= TIMESTAMPTZ '2015-06-01 00:00:00Z'
          AND created_at < TIMESTAMPTZ '2015-10-01 00:00:00Z'
    )
    GROUP BY query_name, label
    QUALIFY row_number() OVER (PARTITION BY query_name ORDER BY cnt DESC, label) <= 5
)
SELECT * FROM rankings
UNION ALL SELECT 'count', '', count(*) FROM push
UNION ALL SELECT 'filter', '', count(*) FILTER (actor_login = 'zuvreliq') FROM push
UNION ALL SELECT 'regexp', '', count(*) FILTER (repo_name SIMILAR TO 'zuvreliq/[^/]*') FROM push
UNION ALL SELECT 'stat-small', hour(created_at AT TIME ZONE 'UTC')::VARCHAR, count(*)
FROM push GROUP BY ALL
