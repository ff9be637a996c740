SELECT repo_name, count(*) AS cnt
FROM push
GROUP BY ALL
ORDER BY cnt DESC, repo_name
LIMIT 5
