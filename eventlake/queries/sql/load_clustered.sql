SELECT strftime(created_at AT TIME ZONE 'UTC', '%Y%m')::INT AS month_key,
       id, actor_id, actor_login, repo_id, repo_name, created_at, head, before, size, distinct_size
FROM loadable_pushes
