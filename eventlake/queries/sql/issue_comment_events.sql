SELECT line_id, id, actor_id, actor_login, repo_id, repo_name, created_at,
       regexp_replace(coalesce(doc ->> '$.payload.action', ''), unsafe, ' ', 'g') AS action,
       try_cast(issue ->> '$.id' AS BIGINT) AS issue_id,
       try_cast(issue ->> '$.number' AS BIGINT) AS issue_number,
       regexp_replace(coalesce(issue ->> '$.html_url', ''), unsafe, ' ', 'g') AS issue_url,
       regexp_replace(coalesce(issue ->> '$.title', ''), unsafe, ' ', 'g') AS issue_title,
       regexp_replace(coalesce(issue ->> '$.state', ''), unsafe, ' ', 'g') AS issue_state,
       regexp_replace(coalesce(issue ->> '$.created_at', ''), unsafe, ' ', 'g')
           AS issue_created_at,
       regexp_replace(coalesce(issue ->> '$.user.login', ''), unsafe, ' ', 'g')
           AS issue_user_login,
       try_cast(issue ->> '$.user.id' AS BIGINT) AS issue_user_id,
       try_cast(doc ->> '$.payload.comment.id' AS BIGINT) AS comment_id,
       regexp_replace(coalesce(doc ->> '$.payload.comment.body', ''), unsafe, ' ', 'g')
           AS comment_body
FROM (SELECT *, doc -> '$.payload.issue' AS issue FROM flat_envelopes)
WHERE type = 'IssueCommentEvent'
