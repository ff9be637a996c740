SELECT 'push_y' || replace(month, '-', 'm') AS partition_name, count(*) AS row_count,
       count(*) FILTER (strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') <> month)
           AS misplaced_rows,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM (SELECT *, string_split(file_path, '/')[-1][:7] AS month FROM loadable_pushes)
WHERE regexp_full_match(month, '201[5-8]-(0[1-9]|1[0-2])')
GROUP BY 1
