-- The lines of the push files that have no bad line.
SELECT * FROM checked_pushes
WHERE file_path IS NOT NULL
QUALIFY count(reason) OVER (PARTITION BY file_path) = 0
