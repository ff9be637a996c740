-- One row per flat row of the seven default kinds.
SELECT lower(type) AS kind, * FROM flat_envelopes
WHERE type IN ('PushEvent', 'WatchEvent', 'IssueCommentEvent', 'PullRequestEvent', 'IssuesEvent',
               'ForkEvent')
UNION ALL
SELECT 'push_commit', e.*
FROM flat_envelopes e, range(json_array_length(doc, '$.payload.commits')::BIGINT)
WHERE type = 'PushEvent'
