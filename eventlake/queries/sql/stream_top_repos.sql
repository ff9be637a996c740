SELECT month, row_number() OVER (PARTITION BY month ORDER BY cnt DESC, repo_name)::INT AS place,
       repo_name, cnt
FROM (
    SELECT strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') AS month, repo_name, count(*) AS cnt
    FROM feed_pushes GROUP BY ALL
)
QUALIFY place <= 5
