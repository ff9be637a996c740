WITH marked AS (
    SELECT *, repo_name IS DISTINCT FROM lag(repo_name) OVER in_order AS renamed
    FROM push
    WINDOW in_order AS (PARTITION BY repo_id ORDER BY created_at, id, repo_name)
),
numbered AS (
    SELECT *, count(*) FILTER (renamed) OVER in_order AS version
    FROM marked
    WINDOW in_order AS (PARTITION BY repo_id ORDER BY created_at, id, repo_name)
)
SELECT repo_id, version, repo_name, min(created_at) AS valid_from,
       lead(min(created_at)) OVER (PARTITION BY repo_id ORDER BY version) AS valid_to,
       count(*) AS pushes
FROM numbered
GROUP BY repo_id, version, repo_name
