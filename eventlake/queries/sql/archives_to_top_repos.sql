SELECT repo_name, count(*) AS cnt
FROM flat_envelopes
WHERE type = 'PushEvent'
  AND regexp_full_match(id, '-?[0-9]+') AND try_cast(id AS BIGINT) IS NOT NULL
  AND actor_id IS NOT NULL AND repo_id IS NOT NULL AND event_time IS NOT NULL
  AND (doc ->> '$.payload.size') IS NOT NULL AND (doc ->> '$.payload.distinct_size') IS NOT NULL
  AND regexp_full_match(doc ->> '$.payload.head', '[0-9a-fA-F]{40}')
  AND regexp_full_match(doc ->> '$.payload.before', '[0-9a-fA-F]{40}')
GROUP BY ALL
ORDER BY cnt DESC, repo_name
LIMIT 5
