WITH t AS (SELECT artist_id, unnest(artist_terms) AS term FROM songs WHERE artist_id IS NOT NULL)
SELECT a.artist_id,
       coalesce((SELECT list(DISTINCT term ORDER BY term) FROM t WHERE t.artist_id = a.artist_id AND term IS NOT NULL), []::VARCHAR[]) AS terms
FROM (SELECT DISTINCT artist_id FROM songs WHERE artist_id IS NOT NULL) a
