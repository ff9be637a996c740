WITH active AS (
    SELECT DISTINCT actor_id, date_trunc('month', created_at AT TIME ZONE 'UTC') AS start FROM push
),
members AS (SELECT actor_id, min(start) AS cohort FROM active GROUP BY ALL),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM members GROUP BY ALL)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
       date_diff('month', cohort, start)::INT AS months_since,
       count(*) AS active_actors, cohort_size, count(*) / cohort_size AS retention
FROM active JOIN members USING (actor_id) JOIN sizes USING (cohort)
GROUP BY cohort, start, cohort_size
