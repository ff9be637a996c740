SELECT day, if(complete_at < TIMESTAMPTZ '2018-10-01 00:00:00Z', 1, 2) AS first_run, pushes
FROM archive_days
WHERE day BETWEEN DATE '2018-09-01' AND DATE '2018-09-30' AND archives = 24 AND invalid = 0
