-- Each line of a push file or of the feed, typed, with the first reason why it is bad, if any.
SELECT line_id, file_path, received_at, line, f, has_quote,
       numbers[1] AS id, numbers[2] AS actor_id, f[3] AS actor_login,
       numbers[4] AS repo_id, f[5] AS repo_name, times[6] AS created_at,
       CASE WHEN regexp_full_match(f[7], '[0-9a-fA-F]{40}') THEN lower(f[7]) END AS head,
       CASE WHEN regexp_full_match(f[8], '[0-9a-fA-F]{40}') THEN lower(f[8]) END AS before,
       numbers[9] AS size, numbers[10] AS distinct_size,
       CASE WHEN len(f) <> 10 OR has_quote THEN 'bad_fields'
            WHEN list_count([id, actor_id, repo_id, size, distinct_size]) < 5 THEN 'bad_number'
            WHEN created_at IS NULL THEN 'bad_time'
            WHEN head IS NULL OR before IS NULL THEN 'bad_hash' END AS reason
FROM csv_fields
WHERE file_path IS NULL OR ends_with(file_path, 'pushevent.csv.gz')
