-- The good lines of the feed, and whether each came within a day of its event.
SELECT *, epoch_us(received_at) - epoch_us(created_at) <= 86400000000 AS in_time
FROM checked_pushes
WHERE file_path IS NULL AND reason IS NULL
