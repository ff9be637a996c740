WITH dated AS (
    SELECT try_cast(lines.file_name[:10] AS DATE) AS day, reason, event_time,
           events.doc ->> '$.id' AS id
    FROM checked_events lines LEFT JOIN valid_events events USING (line_id)
    WHERE regexp_full_match(lines.file_name, '\d{4}-\d\d-\d\d-(1?\d|2[0-3])\.json\.gz')
      AND day IS NOT NULL
)
SELECT day, count(*) AS line_count, count(reason) AS invalid_lines,
       count(*) FILTER (reason IS NULL AND event_time IS NULL) AS untimed,
       count(*) FILTER ((event_time AT TIME ZONE 'UTC')::DATE <> day) AS other_day,
       count(id) FILTER (copy > 1) AS repeats
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY day) AS copy FROM dated)
GROUP BY day
