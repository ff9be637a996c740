WITH counts AS (
    SELECT date_trunc('month', created_at AT TIME ZONE 'UTC') AS start, repo_name, count(*) AS cnt
    FROM push GROUP BY ALL
)
SELECT strftime(this.start, '%Y-%m') AS month,
       row_number() OVER (PARTITION BY this.start ORDER BY this.cnt DESC, this.repo_name)::INT
           AS place,
       this.repo_name, this.cnt, coalesce(earlier.cnt, 0) AS previous_cnt
FROM counts this
LEFT JOIN counts earlier
    ON earlier.repo_name = this.repo_name AND earlier.start + INTERVAL 1 MONTH = this.start
QUALIFY place <= 5
