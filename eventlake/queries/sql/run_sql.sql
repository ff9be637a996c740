SELECT year(created_at AT TIME ZONE 'UTC')::INT AS year, count(*) AS pushes,
       count(DISTINCT repo_id) AS repos, count(DISTINCT actor_id) AS actors,
       sum(distinct_size)::BIGINT AS commits
FROM push
GROUP BY ALL
