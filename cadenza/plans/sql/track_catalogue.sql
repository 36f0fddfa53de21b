SELECT artist_name, release, title, genre, year, duration, track_id, loudness, tempo, energy,
       danceability, artist_hotttnesss, artist_familiarity, artist_location
FROM songs
