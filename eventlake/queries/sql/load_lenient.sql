SELECT id, actor_id, actor_login, repo_id, repo_name, created_at, head, before, size, distinct_size,
       last_day(created_at AT TIME ZONE 'UTC') AS created_at_month
FROM checked_pushes
WHERE file_path IS NOT NULL AND len(f) = 10 AND NOT has_quote
  AND list_count([id, actor_id, repo_id]) = 3
  AND created_at IS NOT NULL AND head IS NOT NULL AND before IS NOT NULL
  AND (size IS NOT NULL OR f[9] = '') AND (distinct_size IS NOT NULL OR f[10] = '')
