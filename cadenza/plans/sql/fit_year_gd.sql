WITH RECURSIVE ex AS (
  SELECT CAST(year AS DOUBLE) AS label, year, avg(duration) AS duration, avg(tempo) AS tempo,
         avg(loudness) AS loudness
  FROM songs WHERE year <> 0 GROUP BY year),
usable AS (
  SELECT * FROM ex
  WHERE duration IS NOT NULL AND tempo IS NOT NULL AND loudness IS NOT NULL
    AND isfinite(duration) AND isfinite(tempo) AND isfinite(loudness)),
gd(t, w1, w2, w3, b, step_norm, done) AS (
  SELECT 0, 0e0, 0e0, 0e0, 1e0, 0e0, false
  UNION ALL
  SELECT t + 1, w1 - d1, w2 - d2, w3 - d3, b - d0, sqrt(d1^2 + d2^2 + d3^2 + d0^2),
         t >= 1 AND sqrt(d1^2 + d2^2 + d3^2 + d0^2)
           < 1e-3 * greatest(sqrt((w1 - d1)^2 + (w2 - d2)^2 + (w3 - d3)^2 + (b - d0)^2), 1)
  FROM (SELECT t, w1, w2, w3, b, avg(e * duration) d1, avg(e * tempo) d2,
               avg(e * loudness) d3, avg(e) d0
        FROM (SELECT *, 3.33e-5 / sqrt(t + 1)
                        * (w1 * duration + w2 * tempo + w3 * loudness + b - label) AS e
              FROM gd, usable WHERE t < 20 AND NOT done)
        GROUP BY t, w1, w2, w3, b)),
final AS (SELECT * FROM gd ORDER BY t DESC LIMIT 1)
SELECT w1 AS w_duration, w2 AS w_tempo, w3 AS w_loudness, b AS intercept, CAST(t AS INTEGER) AS iterations
FROM final
