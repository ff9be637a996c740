-- Every archive line with its parsed document and the first reason why it is invalid, if any.
WITH rules(event_type, parent, expected, is_optional, keys) AS (VALUES
    (NULL, '$', 'text', false, ['id', 'type', 'actor.login', 'repo.name', 'created_at']),
    (NULL, '$', 'integer', false, ['actor.id', 'repo.id']),
    (NULL, '$', 'object', false, ['payload']),
    ('PushEvent', '$.payload', 'text', false, ['head', 'before']),
    ('PushEvent', '$.payload', 'integer', false, ['size', 'distinct_size']),
    ('PushEvent', '$.payload', 'list', false, ['commits']),
    ('IssueCommentEvent', '$.payload', 'text', false,
     ['action', 'issue.html_url', 'issue.title', 'issue.state', 'issue.created_at',
      'issue.user.login', 'comment.body']),
    ('IssueCommentEvent', '$.payload', 'integer', false,
     ['issue.id', 'issue.number', 'issue.user.id', 'comment.id']),
    ('IssuesEvent', '$.payload', 'text', false,
     ['action', 'issue.html_url', 'issue.title', 'issue.state', 'issue.created_at',
      'issue.updated_at', 'issue.user.login']),
    ('IssuesEvent', '$.payload', 'integer', false, ['issue.id', 'issue.number']),
    ('IssuesEvent', '$.payload', 'list', false, ['issue.labels']),
    ('PullRequestEvent', '$.payload', 'text', false, ['action']),
    ('PullRequestEvent', '$.payload.pull_request', 'text', false,
     ['url', 'title', 'state', 'body']),
    ('PullRequestEvent', '$.payload.pull_request', 'integer', false,
     ['number', 'comments', 'commits']),
    ('PullRequestEvent', '$.payload.pull_request', 'flag', false, ['merged']),
    ('PullRequestEvent', '$.payload.pull_request', 'object', false, ['base', 'head']),
    ('PullRequestEvent', '$.payload.pull_request', 'object', true,
     ['base.repo', 'base.repo.owner', 'base.repo.license',
      'head.repo', 'head.repo.owner', 'head.repo.license']),
    ('PullRequestEvent', '$.payload.pull_request', 'text', true,
     ['base.repo.full_name', 'base.repo.license.key',
      'head.repo.full_name', 'head.repo.license.key']),
    ('PullRequestEvent', '$.payload.pull_request', 'integer', true,
     ['base.repo.forks', 'head.repo.forks']),
    ('ForkEvent', '$.payload', 'text', false, ['forkee.name', 'forkee.owner.login']),
    ('CreateEvent', '$.payload', 'text', true,
     ['ref_type', 'ref', 'master_branch', 'description', 'pusher_type'])
),
paths AS (
    SELECT event_type, expected, is_optional, parent || '.' || unnest(keys) AS path FROM rules
),
documents AS (
    SELECT line_id, file_name, doc, doc ->> '$.type' AS type
    FROM (SELECT *, try_cast(line AS JSON) AS doc FROM archive_lines)
),
commit_paths AS (
    SELECT line_id, doc, format('$.payload.commits[{}].{}', i, key) AS path
    FROM documents, range(json_array_length(doc, '$.payload.commits')::BIGINT) r(i),
         unnest(['sha', 'author.name', 'author.email']) k(key)
    WHERE type = 'PushEvent'
),
label_paths AS (
    SELECT line_id, doc, format('$.payload.issue.labels[{}].name', i) AS path
    FROM documents, range(json_array_length(doc, '$.payload.issue.labels')::BIGINT) r(i)
    WHERE type = 'IssuesEvent'
),
demands AS (
    SELECT line_id, doc, path, expected, is_optional,
           if(event_type IS NULL, 'bad_envelope', 'bad_payload') AS reason
    FROM documents JOIN paths ON event_type IS NULL OR event_type = type
    UNION ALL SELECT *, 'text', false, 'bad_payload' FROM commit_paths
    UNION ALL SELECT *, 'text', false, 'bad_payload' FROM label_paths
),
faults AS (
    SELECT line_id, min(reason) AS reason
    FROM (SELECT *, coalesce(json_type(doc, path), 'MISSING') AS found FROM demands)
    WHERE NOT (is_optional AND found IN ('MISSING', 'NULL'))
      AND NOT CASE expected
          WHEN 'object' THEN found = 'OBJECT'
          WHEN 'list' THEN found = 'ARRAY'
          WHEN 'text' THEN found IN ('VARCHAR', 'NULL')
          WHEN 'flag' THEN found IN ('BOOLEAN', 'NULL')
          ELSE found = 'NULL'
               OR found IN ('BIGINT', 'UBIGINT') AND try_cast(doc ->> path AS BIGINT) IS NOT NULL
          END
    GROUP BY line_id
)
SELECT line_id, file_name, doc, type,
       if(json_type(doc) IS DISTINCT FROM 'OBJECT', 'bad_json', faults.reason) AS reason
FROM documents LEFT JOIN faults USING (line_id)
