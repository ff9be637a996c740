SELECT kind, id, actor_id, actor_login, repo_id, repo_name, created_at,
       MAP {'pushevent': 10, 'push_commit': 9, 'watchevent': 6, 'issuecommentevent': 17,
            'pullrequestevent': 23, 'issuesevent': 16, 'forkevent': 8}[kind] AS field_count
FROM flat_kinds
WHERE regexp_full_match(file_name, '2018-09-19-(1?\d|2[0-3])\.json\.gz')
