WITH timed AS (
    SELECT *, try_cast(doc ->> '$.payload.issue.id' AS BIGINT) AS issue_id
    FROM valid_events WHERE event_time IS NOT NULL
),
talk AS (
    SELECT issue_id, count(DISTINCT doc ->> '$.payload.comment.id') AS comments,
           min(event_time) AS first_comment_at
    FROM timed WHERE type = 'IssueCommentEvent' GROUP BY ALL
)
SELECT issue_id, repo_id, doc ->> '$.payload.issue.state' AS state, event_time AS changed_at,
       doc ->> '$.payload.issue.labels[*].name' AS labels,
       coalesce(comments, 0) AS comments, first_comment_at
FROM timed LEFT JOIN talk USING (issue_id)
WHERE type = 'IssuesEvent' AND issue_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY event_time DESC, line_id DESC) = 1
