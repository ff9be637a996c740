SELECT file_path, if(ends_with(file_path, 'pushevent.csv.gz'), 'import', 'skip') AS action,
       count(*) AS line_count
FROM flat_lines
WHERE ends_with(lower(file_path), '.csv.gz') AND contains(file_path, '2018-')
GROUP BY ALL
