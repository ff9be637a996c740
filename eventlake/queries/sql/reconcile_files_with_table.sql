WITH filed AS (SELECT DISTINCT id, (created_at AT TIME ZONE 'UTC')::DATE AS day FROM filed_pushes),
stored AS (SELECT DISTINCT id, (created_at AT TIME ZONE 'UTC')::DATE AS day FROM push)
SELECT day,
       count(*) FILTER (stored.id IS NULL) AS only_in_files,
       count(*) FILTER (filed.id IS NULL) AS only_in_table,
       count(*) FILTER (filed.id = stored.id) AS in_both
FROM filed FULL JOIN stored USING (id, day)
GROUP BY ALL
