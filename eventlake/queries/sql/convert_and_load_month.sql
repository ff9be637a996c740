WITH loaded AS (
    SELECT actor_login, repo_name, lower(doc ->> '$.payload.before') AS before,
           try_cast(rpad(created_at, 20, 'Z') || substr(created_at, 21) AS TIMESTAMPTZ)
               AT TIME ZONE 'UTC' AS moment
    FROM flat_envelopes
    WHERE type = 'PushEvent'
      AND regexp_full_match(file_name, '2018-09-(0[1-9]|[12]\d|30)-(1?\d|2[0-3])\.json\.gz')
      AND regexp_full_match(id, '-?[0-9]+') AND try_cast(id AS BIGINT) IS NOT NULL
      AND actor_id IS NOT NULL AND repo_id IS NOT NULL AND moment IS NOT NULL
      AND regexp_full_match(
          created_at,
          '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3])(:[0-5]\d){2}(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)?'
      )
      AND regexp_full_match(doc ->> '$.payload.head', '[0-9a-fA-F]{40}')
      AND regexp_full_match(before, '[0-9a-f]{40}')
),
rankings AS (
    SELECT query_name, label, count(*) AS cnt
    FROM (
        SELECT 'stat' AS query_name, repo_name AS label FROM loaded
        UNION ALL SELECT 'stat-large', before FROM loaded
        UNION ALL SELECT 'stat-time-limit', repo_name FROM loaded
        WHERE moment >= '2018-09-10' AND moment < '2018-09-17'
    )
    GROUP BY query_name, label
    QUALIFY row_number() OVER (PARTITION BY query_name ORDER BY cnt DESC, label) <= 5
)
SELECT * FROM rankings
UNION ALL SELECT 'count', '', count(*) FROM loaded
UNION ALL SELECT 'filter', '', count(*) FILTER (actor_login = 'zuvreliq') FROM loaded
UNION ALL SELECT 'regexp', '', count(*) FILTER (repo_name SIMILAR TO 'zuvreliq/[^/]*') FROM loaded
UNION ALL SELECT 'stat-small', hour(moment)::VARCHAR, count(*) FROM loaded GROUP BY ALL
