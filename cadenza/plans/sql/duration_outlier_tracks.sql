WITH k AS (SELECT track_id, source_path, ingested_at, year, duration
           FROM songs WHERE year <> 0 AND duration IS NOT NULL AND NOT isnan(duration)),
b AS (SELECT year, quantile_cont(duration, 0.25) AS p25, quantile_cont(duration, 0.75) AS p75
      FROM k GROUP BY year)
SELECT k.track_id, k.source_path, k.ingested_at, k.year, k.duration, b.p25, b.p75
FROM k JOIN b USING (year)
WHERE k.duration < b.p25 - 3 * (b.p75 - b.p25) OR k.duration > b.p75 + 3 * (b.p75 - b.p25)
