-- The valid events, with their time where it is readable. `unsafe` matches what flat text lacks.
SELECT line_id, file_name, doc, type,
       '[\\",;''\t\x00\r\n]' AS unsafe,
       try_cast(doc ->> '$.actor.id' AS BIGINT) AS actor_id,
       try_cast(doc ->> '$.repo.id' AS BIGINT) AS repo_id,
       CASE WHEN regexp_full_match(
           doc ->> '$.created_at',
           '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3])(:[0-5]\d){2}(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)?'
       ) THEN try_cast(rpad(doc ->> '$.created_at', 20, 'Z') || substr(doc ->> '$.created_at', 21)
                       AS TIMESTAMPTZ) END AS event_time
FROM checked_events
WHERE reason IS NULL
