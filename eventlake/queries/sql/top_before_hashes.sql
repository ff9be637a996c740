SELECT lower(hex(before)) AS before, count(*) AS cnt
FROM push
GROUP BY ALL
ORDER BY cnt DESC, 1
LIMIT 5
