SELECT 'push_event' AS table_name, id, repo_id, created_at, head FROM loadable_pushes
UNION ALL BY NAME
SELECT 'issue_event' AS table_name, numbers[1] AS id, numbers[4] AS repo_id, times[6] AS created_at,
       f[7] AS action, numbers[8] AS issue_id, f[11] AS issue_title, times[14] AS issue_updated_at,
       f[16] AS labels
FROM csv_fields
WHERE ends_with(file_path, 'issuesevent.csv.gz')
QUALIFY bool_and(
    len(f) = 16 AND NOT has_quote
    AND list_count(list_select(numbers, [1, 2, 4, 8, 9])) = 5
    AND list_count(list_select(times, [6, 13, 14])) = 3
) OVER (PARTITION BY file_path)
