-- The true figures that approx_rolling_actors estimates.
WITH dated AS (SELECT (created_at AT TIME ZONE 'UTC')::DATE AS day, actor_id FROM push)
SELECT days.day, count(*) FILTER (dated.day = days.day) AS pushes,
       count(DISTINCT actor_id) AS actors_28d
FROM (SELECT DISTINCT day FROM dated) days
JOIN dated ON dated.day BETWEEN days.day - 27 AND days.day
GROUP BY ALL
ORDER BY days.day
