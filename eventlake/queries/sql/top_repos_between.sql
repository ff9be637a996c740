SELECT repo_name, count(*) AS cnt
FROM push
WHERE created_at >= TIMESTAMPTZ '2015-06-01 00:00:00Z'
  AND created_at < TIMESTAMPTZ '2015-10-01 00:00:00Z'
GROUP BY ALL
ORDER BY cnt DESC, repo_name
LIMIT 5
