SELECT year, count(*) AS n,
       sum(CAST(strlen(artist_name) AS DOUBLE)) AS sum_artist_name_len,
       sum(artist_hotttnesss) AS sum_artist_hotttnesss,
       sum(artist_familiarity) AS sum_artist_familiarity,
       sum(duration) AS sum_duration, sum(loudness) AS sum_loudness, sum(tempo) AS sum_tempo
FROM songs WHERE year <> 0 GROUP BY year
