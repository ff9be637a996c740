SELECT day, repo_id, if(day < '2017-01-01', 'summary', 'detail') AS kept_as,
       count(*) AS pushes, coalesce(sum(distinct_size), 0)::BIGINT AS commits
FROM (SELECT *, (created_at AT TIME ZONE 'UTC')::DATE AS day FROM push)
GROUP BY ALL
