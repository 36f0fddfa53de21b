SELECT * FROM songs
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY ingested_at DESC) = 1
