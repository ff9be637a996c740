SELECT line_id, id, actor_id, actor_login, repo_id, repo_name, created_at,
       regexp_replace(coalesce(doc ->> '$.payload.ref_type', ''), unsafe, ' ', 'g') AS ref_type,
       regexp_replace(coalesce(doc ->> '$.payload.ref', ''), unsafe, ' ', 'g') AS ref,
       regexp_replace(coalesce(doc ->> '$.payload.master_branch', ''), unsafe, ' ', 'g')
           AS master_branch,
       regexp_replace(coalesce(doc ->> '$.payload.description', ''), unsafe, ' ', 'g')
           AS description,
       regexp_replace(coalesce(doc ->> '$.payload.pusher_type', ''), unsafe, ' ', 'g')
           AS pusher_type
FROM flat_envelopes
WHERE type = 'CreateEvent'
