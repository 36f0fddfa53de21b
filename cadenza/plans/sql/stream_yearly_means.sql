SELECT year,
       avg(CAST(strlen(artist_name) AS DOUBLE)) AS artist_name_len,
       avg(artist_hotttnesss) AS artist_hotttnesss,
       avg(artist_familiarity) AS artist_familiarity,
       avg(duration) AS duration, avg(loudness) AS loudness, avg(tempo) AS tempo
FROM songs WHERE year <> 0 GROUP BY year
