SELECT repo_id, repo_name, actor_login, head, created_at AS pushed_at,
       count(*) OVER (PARTITION BY repo_id) AS pushes
FROM feed_pushes
QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY created_at DESC, id DESC, line_id DESC) = 1
