-- The true figures that approx_active_counts estimates.
SELECT period, count(*) AS pushes, count(DISTINCT actor_id) AS actors,
       count(DISTINCT repo_id) AS repos
FROM (SELECT *, strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') AS month FROM push),
     unnest([month, month[:4], 'all']) periods(period)
GROUP BY ALL
ORDER BY period
