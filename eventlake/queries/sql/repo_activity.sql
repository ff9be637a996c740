SELECT repo_id,
       count(*) FILTER (kind = 'pushevent') AS pushes,
       count(*) FILTER (kind = 'watchevent') AS watches,
       count(*) FILTER (kind = 'issuecommentevent') AS issue_comments,
       count(*) FILTER (kind = 'pullrequestevent') AS pull_request_events,
       count(*) FILTER (kind = 'issuesevent') AS issue_events,
       count(*) FILTER (kind = 'forkevent') AS forks,
       count(*) FILTER (kind = 'push_commit') AS commits,
       count(DISTINCT actor_id) AS actors
FROM flat_kinds
WHERE repo_id IS NOT NULL
GROUP BY ALL
