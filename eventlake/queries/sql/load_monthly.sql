WITH months AS (
    SELECT strftime(range, 'push_y%Ym%m') AS partition_name
    FROM range(DATE '2015-01-01', DATE '2019-01-01', INTERVAL 1 MONTH)
),
stored AS (
    SELECT *, strftime(created_at AT TIME ZONE 'UTC', 'push_y%Ym%m') AS partition_name
    FROM loadable_pushes
    QUALIFY bool_and(year(created_at AT TIME ZONE 'UTC') BETWEEN 2015 AND 2018)
        OVER (PARTITION BY file_path)
)
SELECT partition_name, count(id) AS row_count, coalesce(sum(size), 0)::BIGINT AS total_size,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM months LEFT JOIN stored USING (partition_name)
GROUP BY ALL
