SELECT day, coalesce(archives, 0)::INT AS archives_found, coalesce(invalid, 0) AS invalid_lines,
       CASE WHEN archives_found < 24 THEN 'missing_archive'
            WHEN invalid_lines > 0 THEN 'invalid_line'
            ELSE 'published' END AS status,
       if(status = 'published', pushes, 0) AS pushes_written
FROM (SELECT range::DATE AS day FROM range(DATE '2015-01-01', DATE '2019-01-01', INTERVAL 1 DAY))
LEFT JOIN archive_days USING (day)
