WITH latest AS (
    SELECT doc ->> '$.payload.action' AS action, doc -> '$.payload.pull_request' AS pull,
           doc ->> '$.payload.pull_request.number' AS number
    FROM valid_events
    WHERE type = 'PullRequestEvent'
      AND event_time IS NOT NULL AND repo_id IS NOT NULL AND number IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY repo_id, number ORDER BY event_time DESC, line_id DESC) = 1
)
SELECT coalesce(pull ->> '$.base.repo.license.key', '') AS license,
       CASE (pull ->> '$.base.repo.full_name') = (pull ->> '$.head.repo.full_name')
           WHEN true THEN 'same_repo' WHEN false THEN 'fork' ELSE 'unknown' END AS origin,
       count(*) AS closed_count,
       count(*) FILTER ((pull ->> '$.merged') = 'true') AS merged_count,
       merged_count / closed_count AS merge_rate
FROM latest
WHERE action = 'closed'
GROUP BY 1, 2
