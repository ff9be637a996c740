SELECT to_timestamp(chunk * 604800) AS chunk_start, to_timestamp((chunk + 1) * 604800) AS chunk_end,
       count(*) AS row_count, min(created_at) AS first_at, max(created_at) AS last_at
FROM (SELECT *, floor(epoch(created_at) / 604800) AS chunk FROM loadable_pushes)
GROUP BY ALL
