SELECT file_name, start AT TIME ZONE 'UTC' AS hour_start, modified_at IS NOT NULL AS present,
       if(present, coalesce(lines, 0), 0) AS line_count
FROM (
    SELECT range AS start, strftime(range, '%Y-%m-%d-%-H.json.gz') AS file_name
    FROM range(TIMESTAMP '2015-01-01', TIMESTAMP '2019-01-01', INTERVAL 1 HOUR)
    WHERE month(range) = 9
)
LEFT JOIN archive_files USING (file_name)
LEFT JOIN (SELECT file_name, count(*) AS lines FROM archive_lines GROUP BY ALL) USING (file_name)
