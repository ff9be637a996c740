WITH entries AS (
    SELECT repo_id, unnest(doc -> '$.payload.commits[*]') AS entry
    FROM valid_events WHERE type = 'PushEvent'
),
addressed AS (
    SELECT repo_id, entry ->> '$.sha' AS sha,
           translate(entry ->> '$.author.email',
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
    FROM entries
)
SELECT coalesce(regexp_extract(address, '@([^@]*)$', 1), '') AS domain,
       count(DISTINCT sha) AS commits, count(DISTINCT address) AS authors,
       count(DISTINCT repo_id) AS repos
FROM addressed
GROUP BY ALL
