SELECT line_id, id, actor_id, actor_login, repo_id, repo_name, created_at,
       regexp_replace(coalesce(doc ->> '$.payload.head', ''), unsafe, ' ', 'g') AS head,
       regexp_replace(coalesce(doc ->> '$.payload.before', ''), unsafe, ' ', 'g') AS before,
       try_cast(doc ->> '$.payload.size' AS BIGINT) AS size,
       try_cast(doc ->> '$.payload.distinct_size' AS BIGINT) AS distinct_size
FROM flat_envelopes
WHERE type = 'PushEvent'
