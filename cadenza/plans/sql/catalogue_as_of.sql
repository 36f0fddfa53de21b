SELECT * FROM songs
WHERE ingested_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY ingested_at DESC) = 1
