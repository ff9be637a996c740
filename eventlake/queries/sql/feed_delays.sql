SELECT (received_at AT TIME ZONE 'UTC')::DATE AS day,
       count(reason) AS bad_lines,
       count(*) FILTER (delay < 0) AS early,
       count(*) FILTER (delay >= 0 AND delay <= 60) AS within_minute,
       count(*) FILTER (delay > 60 AND delay <= 3600) AS within_hour,
       count(*) FILTER (delay > 3600 AND delay <= 86400) AS within_day,
       count(*) FILTER (delay > 86400) AS later
FROM (
    SELECT *, if(reason IS NULL, epoch_us(received_at) - epoch_us(created_at), NULL) / 1e6 AS delay
    FROM checked_pushes
    WHERE file_path IS NULL
)
GROUP BY ALL
