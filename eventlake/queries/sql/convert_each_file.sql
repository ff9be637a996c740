SELECT regexp_replace(regexp_replace(file_name, '\.gz$', ''), '\.json$', '')
           || '_' || kind || '.csv.gz' AS output_name,
       kind, count(*) AS row_count, count(DISTINCT repo_id) AS repo_count
FROM flat_kinds
GROUP BY ALL
