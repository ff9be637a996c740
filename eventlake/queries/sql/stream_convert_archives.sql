SELECT file_name, kind, count(*) AS row_count
FROM (
    SELECT file_name, kind FROM flat_kinds
    UNION ALL SELECT file_name, 'rejected' FROM checked_events WHERE reason IS NOT NULL
)
WHERE regexp_full_match(file_name, '\d{4}-\d\d-\d\d-(1?\d|2[0-3])\.json\.gz')
  AND try_cast(file_name[:10] AS DATE) IS NOT NULL
GROUP BY ALL
