SELECT year, avg(duration) AS duration, avg(tempo) AS tempo, avg(loudness) AS loudness
FROM songs WHERE year <> 0 GROUP BY year
