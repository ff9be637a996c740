SELECT line_id,
       strftime(coalesce(created_at, push_feed.received_at) AT TIME ZONE 'UTC', 'push_%Y.%m')
           AS index_name,
       id IS NOT NULL AS parsed,
       id, actor_id, actor_login, repo_id, repo_name, created_at, head, before, size, distinct_size
FROM push_feed LEFT JOIN feed_pushes USING (line_id)
