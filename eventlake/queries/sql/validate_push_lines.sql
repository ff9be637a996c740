SELECT line_id, file_path, line, reason
FROM checked_pushes
WHERE file_path IS NOT NULL AND reason IS NOT NULL
