SELECT file_path, if(count(reason) = 0, 'loaded', 'refused') AS status,
       CASE WHEN count(reason) = 0 THEN if(string_split(file_path, '/')[-1] < '2017', 1, 2) END
           AS loaded_in_run,
       count(reason) AS bad_lines, if(count(reason) = 0, count(*), 0) AS rows_in_table
FROM checked_pushes
WHERE file_path IS NOT NULL
GROUP BY file_path
