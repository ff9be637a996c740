SELECT line_id, id, actor_id, actor_login, repo_id, repo_name, created_at,
       try_cast(pull ->> '$.number' AS BIGINT) AS number,
       regexp_replace(coalesce(doc ->> '$.payload.action', ''), unsafe, ' ', 'g') AS action,
       regexp_replace(coalesce(pull ->> '$.url', ''), unsafe, ' ', 'g') AS url,
       regexp_replace(coalesce(pull ->> '$.title', ''), unsafe, ' ', 'g') AS title,
       regexp_replace(coalesce(pull ->> '$.state', ''), unsafe, ' ', 'g') AS state,
       regexp_replace(coalesce(pull ->> '$.body', ''), unsafe, ' ', 'g') AS body,
       try_cast(pull ->> '$.merged' AS BOOLEAN)::INT AS merged,
       try_cast(pull ->> '$.comments' AS BIGINT) AS comments,
       try_cast(pull ->> '$.commits' AS BIGINT) AS commits,
       regexp_replace(coalesce(pull ->> '$.base.repo.full_name', ''), unsafe, ' ', 'g')
           AS base_repo,
       regexp_replace(coalesce(pull ->> '$.head.repo.full_name', ''), unsafe, ' ', 'g')
           AS head_repo,
       CASE WHEN json_type(pull, '$.base.repo.owner') = 'OBJECT'
            THEN json_normalize(pull -> '$.base.repo.owner')::VARCHAR ELSE '' END AS base_owner,
       CASE WHEN json_type(pull, '$.head.repo.owner') = 'OBJECT'
            THEN json_normalize(pull -> '$.head.repo.owner')::VARCHAR ELSE '' END AS head_owner,
       regexp_replace(coalesce(pull ->> '$.base.repo.license.key', ''), unsafe, ' ', 'g')
           AS base_license,
       regexp_replace(coalesce(pull ->> '$.head.repo.license.key', ''), unsafe, ' ', 'g')
           AS head_license,
       coalesce(try_cast(pull ->> '$.base.repo.forks' AS BIGINT), 0) AS base_forks,
       coalesce(try_cast(pull ->> '$.head.repo.forks' AS BIGINT), 0) AS head_forks
FROM (SELECT *, doc -> '$.payload.pull_request' AS pull FROM flat_envelopes)
WHERE type = 'PullRequestEvent'
