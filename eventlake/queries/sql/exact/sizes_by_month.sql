-- The sizes whose quantiles approx_size_quantiles estimates.
SELECT strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') AS month, list(size) AS sizes
FROM push
WHERE size IS NOT NULL
GROUP BY ALL
ORDER BY month
