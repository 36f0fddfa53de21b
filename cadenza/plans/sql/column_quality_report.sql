WITH s AS (SELECT * FROM songs)
SELECT 'track_id' AS column_name, count(*) AS rows, count(*) - count(track_id) AS nulls, 0 AS nans, count(*) FILTER (WHERE track_id = '') AS empties FROM s
UNION ALL SELECT 'artist_id', count(*), count(*) - count(artist_id), 0, count(*) FILTER (WHERE artist_id = '') FROM s
UNION ALL SELECT 'artist_name', count(*), count(*) - count(artist_name), 0, count(*) FILTER (WHERE artist_name = '') FROM s
UNION ALL SELECT 'release', count(*), count(*) - count(release), 0, count(*) FILTER (WHERE release = '') FROM s
UNION ALL SELECT 'title', count(*), count(*) - count(title), 0, count(*) FILTER (WHERE title = '') FROM s
UNION ALL SELECT 'genre', count(*), count(*) - count(genre), 0, count(*) FILTER (WHERE genre = '') FROM s
UNION ALL SELECT 'artist_location', count(*), count(*) - count(artist_location), 0, count(*) FILTER (WHERE artist_location = '') FROM s
UNION ALL SELECT 'year', count(*), count(*) - count(year), 0, 0 FROM s
UNION ALL SELECT 'duration', count(*), count(*) - count(duration), count(*) FILTER (WHERE isnan(duration)), 0 FROM s
UNION ALL SELECT 'loudness', count(*), count(*) - count(loudness), count(*) FILTER (WHERE isnan(loudness)), 0 FROM s
UNION ALL SELECT 'tempo', count(*), count(*) - count(tempo), count(*) FILTER (WHERE isnan(tempo)), 0 FROM s
UNION ALL SELECT 'energy', count(*), count(*) - count(energy), count(*) FILTER (WHERE isnan(energy)), 0 FROM s
UNION ALL SELECT 'danceability', count(*), count(*) - count(danceability), count(*) FILTER (WHERE isnan(danceability)), 0 FROM s
UNION ALL SELECT 'artist_hotttnesss', count(*), count(*) - count(artist_hotttnesss), count(*) FILTER (WHERE isnan(artist_hotttnesss)), 0 FROM s
UNION ALL SELECT 'artist_familiarity', count(*), count(*) - count(artist_familiarity), count(*) FILTER (WHERE isnan(artist_familiarity)), 0 FROM s
UNION ALL SELECT 'artist_terms', count(*), count(*) - count(artist_terms), 0, count(*) FILTER (WHERE len(artist_terms) = 0) FROM s
UNION ALL SELECT 'source_path', count(*), count(*) - count(source_path), 0, count(*) FILTER (WHERE source_path = '') FROM s
UNION ALL SELECT 'ingested_at', count(*), count(*) - count(ingested_at), 0, 0 FROM s
