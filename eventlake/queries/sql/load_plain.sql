SELECT id, actor_id, actor_login, repo_id, repo_name, created_at, head, before, size, distinct_size
FROM (
    SELECT * FROM loadable_pushes
    UNION ALL SELECT * FROM loadable_pushes WHERE contains(file_path, '2018-')
)
