SELECT 'last' AS mode,
       count(*) FILTER (array_to_string(string_split(repo_name, '/')[:-2], '/') = 'zuvreliq') AS cnt
FROM push
UNION ALL
SELECT 'first', count(*) FILTER (split_part(repo_name, '/', 1) = 'zuvreliq') FROM push
