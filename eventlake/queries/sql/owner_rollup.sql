SELECT coalesce(array_to_string(string_split(repo_name, '/')[:-2], '/'), '') AS owner, period,
       count(*) AS pushes, coalesce(sum(distinct_size), 0)::BIGINT AS commits,
       count(DISTINCT repo_id) AS repos, count(DISTINCT actor_id) AS actors
FROM (SELECT *, unnest([strftime(created_at AT TIME ZONE 'UTC', '%Y'), 'all']) AS period FROM push)
GROUP BY ALL
