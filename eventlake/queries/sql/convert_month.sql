SELECT try_cast(file_name[:10] AS DATE) AS day, kind,
       count(*) AS row_count, count(DISTINCT repo_id) AS repo_count
FROM flat_kinds
WHERE regexp_full_match(file_name, '2018-09-(0[1-9]|[12]\d|30)-(1?\d|2[0-3])\.json\.gz')
GROUP BY ALL
