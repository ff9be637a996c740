-- archive_lines: rough_lines
SELECT strftime(moment AT TIME ZONE 'UTC', 'push_%Y.%m') AS index_name,
       number AS id, actor_id, actor_login, repo_id, repo_name, moment AS created_at,
       head, before, size, distinct_size
FROM (
    SELECT *, try_cast(id AS BIGINT) AS number,
           try_cast(rpad(created_at, 20, 'Z') || substr(created_at, 21) AS TIMESTAMPTZ) AS moment,
           lower(doc ->> '$.payload.head') AS head,
           lower(doc ->> '$.payload.before') AS before,
           try_cast(doc ->> '$.payload.size' AS BIGINT) AS size,
           try_cast(doc ->> '$.payload.distinct_size' AS BIGINT) AS distinct_size
    FROM flat_envelopes
    WHERE type = 'PushEvent'
      AND regexp_full_match(file_name, '\d{4}-\d\d-\d\d-(1?\d|2[0-3])\.json\.gz')
      AND try_cast(file_name[:10] AS DATE) IS NOT NULL
      AND regexp_full_match(id, '-?[0-9]+')
      AND regexp_full_match(
          created_at,
          '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3])(:[0-5]\d){2}(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)?'
      )
)
WHERE COLUMNS(['number', 'actor_id', 'repo_id', 'moment', 'size', 'distinct_size']) IS NOT NULL
  AND regexp_full_match(head || ' ' || before, '[0-9a-f]{40} [0-9a-f]{40}')
