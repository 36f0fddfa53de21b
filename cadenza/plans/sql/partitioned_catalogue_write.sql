SELECT year, count(*) AS rows FROM songs GROUP BY year
