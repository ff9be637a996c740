SELECT id, actor_id, actor_login, repo_id, repo_name, created_at,
       lower(hex(head)) AS head, lower(hex(before)) AS before, size, distinct_size,
       'kept' AS outcome
FROM push ANTI JOIN filed_pushes USING (id)
UNION ALL
SELECT id, actor_id, actor_login, repo_id, repo_name, created_at, head, before, size, distinct_size,
       if(id IN (SELECT id FROM push), 'replaced', 'inserted')
FROM filed_pushes
QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id DESC) = 1
