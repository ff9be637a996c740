SELECT hour(created_at AT TIME ZONE 'UTC')::INT AS hour, count(*) AS cnt
FROM push
GROUP BY ALL
ORDER BY hour
