SELECT file_name, doc ->> '$.id' AS id, type, actor_id, doc ->> '$.actor.login' AS actor_login,
       repo_id, doc ->> '$.repo.name' AS repo_name, event_time AS created_at
FROM valid_events
