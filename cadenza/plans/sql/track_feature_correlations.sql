WITH m AS (
  SELECT CAST(year AS DOUBLE) AS year,
         CAST(strlen(artist_name) AS DOUBLE) AS artist_name_len,
         CASE WHEN NOT isnan(artist_hotttnesss) THEN artist_hotttnesss END AS artist_hotttnesss,
         CASE WHEN NOT isnan(artist_familiarity) THEN artist_familiarity END AS artist_familiarity,
         CASE WHEN NOT isnan(duration) THEN duration END AS duration,
         CASE WHEN NOT isnan(loudness) THEN loudness END AS loudness,
         CASE WHEN NOT isnan(tempo) THEN tempo END AS tempo
  FROM songs WHERE year <> 0)
SELECT 'year' AS col_a, 'artist_name_len' AS col_b, regr_count(artist_name_len, year) AS n,
       CASE WHEN regr_count(artist_name_len, year) < 2 OR regr_sxx(artist_name_len, year) = 0 OR regr_syy(artist_name_len, year) = 0 THEN NULL
            ELSE regr_sxy(artist_name_len, year) / sqrt(regr_sxx(artist_name_len, year) * regr_syy(artist_name_len, year)) END AS corr
FROM m
UNION ALL
SELECT 'year' AS col_a, 'artist_hotttnesss' AS col_b, regr_count(artist_hotttnesss, year) AS n,
       CASE WHEN regr_count(artist_hotttnesss, year) < 2 OR regr_sxx(artist_hotttnesss, year) = 0 OR regr_syy(artist_hotttnesss, year) = 0 THEN NULL
            ELSE regr_sxy(artist_hotttnesss, year) / sqrt(regr_sxx(artist_hotttnesss, year) * regr_syy(artist_hotttnesss, year)) END AS corr
FROM m
UNION ALL
SELECT 'year' AS col_a, 'artist_familiarity' AS col_b, regr_count(artist_familiarity, year) AS n,
       CASE WHEN regr_count(artist_familiarity, year) < 2 OR regr_sxx(artist_familiarity, year) = 0 OR regr_syy(artist_familiarity, year) = 0 THEN NULL
            ELSE regr_sxy(artist_familiarity, year) / sqrt(regr_sxx(artist_familiarity, year) * regr_syy(artist_familiarity, year)) END AS corr
FROM m
UNION ALL
SELECT 'year' AS col_a, 'duration' AS col_b, regr_count(duration, year) AS n,
       CASE WHEN regr_count(duration, year) < 2 OR regr_sxx(duration, year) = 0 OR regr_syy(duration, year) = 0 THEN NULL
            ELSE regr_sxy(duration, year) / sqrt(regr_sxx(duration, year) * regr_syy(duration, year)) END AS corr
FROM m
UNION ALL
SELECT 'year' AS col_a, 'loudness' AS col_b, regr_count(loudness, year) AS n,
       CASE WHEN regr_count(loudness, year) < 2 OR regr_sxx(loudness, year) = 0 OR regr_syy(loudness, year) = 0 THEN NULL
            ELSE regr_sxy(loudness, year) / sqrt(regr_sxx(loudness, year) * regr_syy(loudness, year)) END AS corr
FROM m
UNION ALL
SELECT 'year' AS col_a, 'tempo' AS col_b, regr_count(tempo, year) AS n,
       CASE WHEN regr_count(tempo, year) < 2 OR regr_sxx(tempo, year) = 0 OR regr_syy(tempo, year) = 0 THEN NULL
            ELSE regr_sxy(tempo, year) / sqrt(regr_sxx(tempo, year) * regr_syy(tempo, year)) END AS corr
FROM m
UNION ALL
SELECT 'artist_name_len' AS col_a, 'artist_hotttnesss' AS col_b, regr_count(artist_hotttnesss, artist_name_len) AS n,
       CASE WHEN regr_count(artist_hotttnesss, artist_name_len) < 2 OR regr_sxx(artist_hotttnesss, artist_name_len) = 0 OR regr_syy(artist_hotttnesss, artist_name_len) = 0 THEN NULL
            ELSE regr_sxy(artist_hotttnesss, artist_name_len) / sqrt(regr_sxx(artist_hotttnesss, artist_name_len) * regr_syy(artist_hotttnesss, artist_name_len)) END AS corr
FROM m
UNION ALL
SELECT 'artist_name_len' AS col_a, 'artist_familiarity' AS col_b, regr_count(artist_familiarity, artist_name_len) AS n,
       CASE WHEN regr_count(artist_familiarity, artist_name_len) < 2 OR regr_sxx(artist_familiarity, artist_name_len) = 0 OR regr_syy(artist_familiarity, artist_name_len) = 0 THEN NULL
            ELSE regr_sxy(artist_familiarity, artist_name_len) / sqrt(regr_sxx(artist_familiarity, artist_name_len) * regr_syy(artist_familiarity, artist_name_len)) END AS corr
FROM m
UNION ALL
SELECT 'artist_name_len' AS col_a, 'duration' AS col_b, regr_count(duration, artist_name_len) AS n,
       CASE WHEN regr_count(duration, artist_name_len) < 2 OR regr_sxx(duration, artist_name_len) = 0 OR regr_syy(duration, artist_name_len) = 0 THEN NULL
            ELSE regr_sxy(duration, artist_name_len) / sqrt(regr_sxx(duration, artist_name_len) * regr_syy(duration, artist_name_len)) END AS corr
FROM m
UNION ALL
SELECT 'artist_name_len' AS col_a, 'loudness' AS col_b, regr_count(loudness, artist_name_len) AS n,
       CASE WHEN regr_count(loudness, artist_name_len) < 2 OR regr_sxx(loudness, artist_name_len) = 0 OR regr_syy(loudness, artist_name_len) = 0 THEN NULL
            ELSE regr_sxy(loudness, artist_name_len) / sqrt(regr_sxx(loudness, artist_name_len) * regr_syy(loudness, artist_name_len)) END AS corr
FROM m
UNION ALL
SELECT 'artist_name_len' AS col_a, 'tempo' AS col_b, regr_count(tempo, artist_name_len) AS n,
       CASE WHEN regr_count(tempo, artist_name_len) < 2 OR regr_sxx(tempo, artist_name_len) = 0 OR regr_syy(tempo, artist_name_len) = 0 THEN NULL
            ELSE regr_sxy(tempo, artist_name_len) / sqrt(regr_sxx(tempo, artist_name_len) * regr_syy(tempo, artist_name_len)) END AS corr
FROM m
UNION ALL
SELECT 'artist_hotttnesss' AS col_a, 'artist_familiarity' AS col_b, regr_count(artist_familiarity, artist_hotttnesss) AS n,
       CASE WHEN regr_count(artist_familiarity, artist_hotttnesss) < 2 OR regr_sxx(artist_familiarity, artist_hotttnesss) = 0 OR regr_syy(artist_familiarity, artist_hotttnesss) = 0 THEN NULL
            ELSE regr_sxy(artist_familiarity, artist_hotttnesss) / sqrt(regr_sxx(artist_familiarity, artist_hotttnesss) * regr_syy(artist_familiarity, artist_hotttnesss)) END AS corr
FROM m
UNION ALL
SELECT 'artist_hotttnesss' AS col_a, 'duration' AS col_b, regr_count(duration, artist_hotttnesss) AS n,
       CASE WHEN regr_count(duration, artist_hotttnesss) < 2 OR regr_sxx(duration, artist_hotttnesss) = 0 OR regr_syy(duration, artist_hotttnesss) = 0 THEN NULL
            ELSE regr_sxy(duration, artist_hotttnesss) / sqrt(regr_sxx(duration, artist_hotttnesss) * regr_syy(duration, artist_hotttnesss)) END AS corr
FROM m
UNION ALL
SELECT 'artist_hotttnesss' AS col_a, 'loudness' AS col_b, regr_count(loudness, artist_hotttnesss) AS n,
       CASE WHEN regr_count(loudness, artist_hotttnesss) < 2 OR regr_sxx(loudness, artist_hotttnesss) = 0 OR regr_syy(loudness, artist_hotttnesss) = 0 THEN NULL
            ELSE regr_sxy(loudness, artist_hotttnesss) / sqrt(regr_sxx(loudness, artist_hotttnesss) * regr_syy(loudness, artist_hotttnesss)) END AS corr
FROM m
UNION ALL
SELECT 'artist_hotttnesss' AS col_a, 'tempo' AS col_b, regr_count(tempo, artist_hotttnesss) AS n,
       CASE WHEN regr_count(tempo, artist_hotttnesss) < 2 OR regr_sxx(tempo, artist_hotttnesss) = 0 OR regr_syy(tempo, artist_hotttnesss) = 0 THEN NULL
            ELSE regr_sxy(tempo, artist_hotttnesss) / sqrt(regr_sxx(tempo, artist_hotttnesss) * regr_syy(tempo, artist_hotttnesss)) END AS corr
FROM m
UNION ALL
SELECT 'artist_familiarity' AS col_a, 'duration' AS col_b, regr_count(duration, artist_familiarity) AS n,
       CASE WHEN regr_count(duration, artist_familiarity) < 2 OR regr_sxx(duration, artist_familiarity) = 0 OR regr_syy(duration, artist_familiarity) = 0 THEN NULL
            ELSE regr_sxy(duration, artist_familiarity) / sqrt(regr_sxx(duration, artist_familiarity) * regr_syy(duration, artist_familiarity)) END AS corr
FROM m
UNION ALL
SELECT 'artist_familiarity' AS col_a, 'loudness' AS col_b, regr_count(loudness, artist_familiarity) AS n,
       CASE WHEN regr_count(loudness, artist_familiarity) < 2 OR regr_sxx(loudness, artist_familiarity) = 0 OR regr_syy(loudness, artist_familiarity) = 0 THEN NULL
            ELSE regr_sxy(loudness, artist_familiarity) / sqrt(regr_sxx(loudness, artist_familiarity) * regr_syy(loudness, artist_familiarity)) END AS corr
FROM m
UNION ALL
SELECT 'artist_familiarity' AS col_a, 'tempo' AS col_b, regr_count(tempo, artist_familiarity) AS n,
       CASE WHEN regr_count(tempo, artist_familiarity) < 2 OR regr_sxx(tempo, artist_familiarity) = 0 OR regr_syy(tempo, artist_familiarity) = 0 THEN NULL
            ELSE regr_sxy(tempo, artist_familiarity) / sqrt(regr_sxx(tempo, artist_familiarity) * regr_syy(tempo, artist_familiarity)) END AS corr
FROM m
UNION ALL
SELECT 'duration' AS col_a, 'loudness' AS col_b, regr_count(loudness, duration) AS n,
       CASE WHEN regr_count(loudness, duration) < 2 OR regr_sxx(loudness, duration) = 0 OR regr_syy(loudness, duration) = 0 THEN NULL
            ELSE regr_sxy(loudness, duration) / sqrt(regr_sxx(loudness, duration) * regr_syy(loudness, duration)) END AS corr
FROM m
UNION ALL
SELECT 'duration' AS col_a, 'tempo' AS col_b, regr_count(tempo, duration) AS n,
       CASE WHEN regr_count(tempo, duration) < 2 OR regr_sxx(tempo, duration) = 0 OR regr_syy(tempo, duration) = 0 THEN NULL
            ELSE regr_sxy(tempo, duration) / sqrt(regr_sxx(tempo, duration) * regr_syy(tempo, duration)) END AS corr
FROM m
UNION ALL
SELECT 'loudness' AS col_a, 'tempo' AS col_b, regr_count(tempo, loudness) AS n,
       CASE WHEN regr_count(tempo, loudness) < 2 OR regr_sxx(tempo, loudness) = 0 OR regr_syy(tempo, loudness) = 0 THEN NULL
            ELSE regr_sxy(tempo, loudness) / sqrt(regr_sxx(tempo, loudness) * regr_syy(tempo, loudness)) END AS corr
FROM m
