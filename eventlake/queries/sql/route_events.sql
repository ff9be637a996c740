SELECT destination, coalesce(strftime(event_time AT TIME ZONE 'UTC', '%Y-%m'), 'unknown') AS month,
       count(*) AS row_count
FROM (
    SELECT kind AS destination, event_time FROM flat_kinds
    UNION ALL SELECT 'dropped', event_time FROM valid_events ANTI JOIN flat_kinds USING (line_id)
    UNION ALL SELECT 'rejected', NULL FROM checked_events WHERE reason IS NOT NULL
)
GROUP BY ALL
