SELECT DISTINCT
       id, actor_id, actor_login, repo_id, repo_name, created_at, head, before, size, distinct_size
FROM feed_pushes
