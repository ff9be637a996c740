-- Each day with listed hourly archives: how many, when the last came, and what their lines hold.
SELECT try_cast(file_name[:10] AS DATE) AS day,
       count(DISTINCT file_name) AS archives,
       max(modified_at) AS complete_at,
       count(reason) AS invalid,
       count(*) FILTER (type = 'PushEvent') AS pushes
FROM archive_files LEFT JOIN checked_events USING (file_name)
WHERE regexp_full_match(file_name, '\d{4}-\d\d-\d\d-(1?\d|2[0-3])\.json\.gz')
GROUP BY ALL
