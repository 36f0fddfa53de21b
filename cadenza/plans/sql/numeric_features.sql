SELECT track_id, year, CAST(strlen(artist_name) AS DOUBLE) AS artist_name_len,
       artist_hotttnesss, artist_familiarity, duration, loudness, tempo
FROM songs
