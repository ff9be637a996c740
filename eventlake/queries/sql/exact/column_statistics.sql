-- What analyze_table returns, with the true number of distinct values in place of an estimate.
WITH numbers AS (
    FROM push UNPIVOT INCLUDE NULLS (value FOR name IN (id, actor_id, repo_id, size, distinct_size))
),
texts AS (
    FROM (
        SELECT actor_login, repo_name, lower(hex(head)) AS head, lower(hex(before)) AS before
        FROM push
    ) UNPIVOT INCLUDE NULLS (value FOR name IN (actor_login, repo_name, head, before))
),
times AS (SELECT created_at AT TIME ZONE 'UTC' AS value FROM push)
SELECT name AS column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       min(value)::VARCHAR AS min_value, max(value)::VARCHAR AS max_value,
       count(DISTINCT value) AS distinct_count
FROM numbers GROUP BY name
UNION ALL
SELECT name, count(*), count(*) - count(value), min(value), max(value), count(DISTINCT value)
FROM texts GROUP BY name
UNION ALL
SELECT 'created_at', count(*), count(*) - count(value), strftime(min(value), '%Y-%m-%d %H:%M:%S'),
       strftime(max(value), '%Y-%m-%d %H:%M:%S'), count(DISTINCT value)
FROM times
ORDER BY column_name
