SELECT CAST(year AS DOUBLE) AS label, [avg(duration), avg(tempo), avg(loudness)] AS features
FROM songs WHERE year <> 0 GROUP BY year
