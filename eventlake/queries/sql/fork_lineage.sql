WITH RECURSIVE forks AS (
    SELECT (doc ->> '$.payload.forkee.owner.login') || '/' || (doc ->> '$.payload.forkee.name')
               AS fork_repo,
           doc ->> '$.repo.name' AS parent_repo
    FROM valid_events
    WHERE type = 'ForkEvent' AND event_time IS NOT NULL AND fork_repo <> parent_repo
    QUALIFY row_number() OVER (PARTITION BY fork_repo ORDER BY event_time, line_id) = 1
),
descent AS (
    SELECT fork_repo, parent_repo AS root_repo, 1::BIGINT AS depth
    FROM forks WHERE parent_repo NOT IN (SELECT fork_repo FROM forks)
    UNION ALL
    SELECT f.fork_repo, root_repo, depth + 1
    FROM descent d JOIN forks f ON f.parent_repo = d.fork_repo
)
SELECT fork_repo, parent_repo, root_repo, depth FROM forks LEFT JOIN descent USING (fork_repo)
