WITH paused AS (
    SELECT *, epoch(created_at) - lag(epoch(created_at)) OVER by_actor > 1800 AS opens
    FROM feed_pushes
    WHERE in_time
    WINDOW by_actor AS (PARTITION BY actor_id ORDER BY created_at)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY actor_id ORDER BY created_at) AS session
    FROM paused
)
SELECT actor_id, min(created_at) AS session_start, max(created_at) AS session_end,
       count(*) AS pushes, sum(distinct_size)::BIGINT AS commits
FROM numbered
GROUP BY actor_id, session
