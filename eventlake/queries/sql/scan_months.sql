SELECT pattern, strftime(created_at AT TIME ZONE 'UTC', 'push_%Y.%m') AS index_name,
       count(*) AS row_count, min(created_at) AS first_at, max(created_at) AS last_at
FROM push, (VALUES ('push*'), ('push_2016.*')) patterns(pattern)
WHERE index_name GLOB pattern
GROUP BY ALL
