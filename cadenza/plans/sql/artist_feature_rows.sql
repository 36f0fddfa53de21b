SELECT track_id, year, loudness, artist_hotttnesss, artist_familiarity FROM songs
