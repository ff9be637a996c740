SELECT line_id, id, actor_id, actor_login, repo_id, repo_name, created_at,
       regexp_replace(coalesce(doc ->> '$.payload.forkee.name', ''), unsafe, ' ', 'g')
           AS fork_name,
       regexp_replace(coalesce(doc ->> '$.payload.forkee.owner.login', ''), unsafe, ' ', 'g')
           AS fork_owner_login
FROM flat_envelopes
WHERE type = 'ForkEvent'
