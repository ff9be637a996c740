-- The good lines of push files.
SELECT * FROM checked_pushes WHERE file_path IS NOT NULL AND reason IS NULL
