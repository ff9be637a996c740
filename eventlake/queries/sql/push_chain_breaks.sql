WITH numbered AS (
    SELECT *, row_number() OVER in_order AS n, lag(head) OVER in_order AS last_head
    FROM (SELECT DISTINCT repo_id, created_at, id, head, before FROM push)
    WINDOW in_order AS (PARTITION BY repo_id ORDER BY created_at, id, head, before)
),
seen AS (SELECT repo_id, head AS before, min(n) AS first_n FROM numbered GROUP BY repo_id, head),
classed AS (
    SELECT repo_id,
           CASE WHEN hex(before) = repeat('0', 40) THEN 1
                WHEN before = last_head THEN 2
                WHEN first_n < n THEN 3
                ELSE 4 END AS class
    FROM numbered LEFT JOIN seen USING (repo_id, before)
)
SELECT repo_id,
       count(*) FILTER (class = 1) AS new_branch, count(*) FILTER (class = 2) AS continued,
       count(*) FILTER (class = 3) AS from_older, count(*) FILTER (class = 4) AS unknown_parent
FROM classed
GROUP BY ALL
