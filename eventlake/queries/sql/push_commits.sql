SELECT line_id, id, actor_id, actor_login, repo_id, repo_name, created_at,
       regexp_replace(coalesce(entry ->> '$.author.name', ''), unsafe, ' ', 'g') AS author_name,
       regexp_replace(coalesce(entry ->> '$.author.email', ''), unsafe, ' ', 'g') AS author_email,
       regexp_replace(coalesce(entry ->> '$.sha', ''), unsafe, ' ', 'g') AS sha
FROM (SELECT *, unnest(doc -> '$.payload.commits[*]') AS entry FROM flat_envelopes)
WHERE type = 'PushEvent'
