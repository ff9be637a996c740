-- The valid events with the six envelope columns as flat rows hold them.
SELECT line_id, file_name, doc, type, unsafe, event_time,
       regexp_replace(coalesce(doc ->> '$.id', ''), unsafe, ' ', 'g') AS id,
       actor_id,
       regexp_replace(coalesce(doc ->> '$.actor.login', ''), unsafe, ' ', 'g') AS actor_login,
       repo_id,
       regexp_replace(coalesce(doc ->> '$.repo.name', ''), unsafe, ' ', 'g') AS repo_name,
       regexp_replace(coalesce(doc ->> '$.created_at', ''), unsafe, ' ', 'g') AS created_at
FROM valid_events
