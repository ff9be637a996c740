SELECT id, actor_id, actor_login, repo_id, repo_name, created_at,
       lower(hex(head)) AS head, lower(hex(before)) AS before, size, distinct_size,
       count(*) OVER (PARTITION BY id) AS copies
FROM push
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY created_at, actor_id, actor_login, repo_id, repo_name, push.head, push.before,
             size NULLS LAST, distinct_size NULLS LAST
) = 1
