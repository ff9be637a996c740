SELECT lower(hex(before)) AS before, count(*) AS cnt
FROM push
GROUP BY ALL
HAVING 1000 * count(*) > (SELECT count(*) FROM push)
