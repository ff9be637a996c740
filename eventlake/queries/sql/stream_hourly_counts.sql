SELECT date_trunc('hour', created_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       count(*) AS pushes, sum(distinct_size)::BIGINT AS commits
FROM feed_pushes
WHERE in_time
GROUP BY ALL
