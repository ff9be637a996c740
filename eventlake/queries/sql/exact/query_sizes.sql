SELECT after_import, count(id), count(DISTINCT repo_name), count(DISTINCT before),
       count(id) FILTER (created_at >= '2015-06-01 00:00:00Z' AND created_at < '2015-10-01 00:00:00Z')
FROM (VALUES (1), (2)) AS imports(after_import)
LEFT JOIN push ON after_import = 2 OR created_at < '2017-01-01 00:00:00Z'
GROUP BY ALL
