SELECT line_id, id, actor_id, actor_login, repo_id, repo_name, created_at
FROM flat_envelopes
WHERE type = 'WatchEvent'
