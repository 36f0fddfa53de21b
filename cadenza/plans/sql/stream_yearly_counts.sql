SELECT year, count(*) AS n FROM songs WHERE year <> 0 GROUP BY year
