SELECT year,
       ('0x' || substr(md5('15:' || CAST(year AS VARCHAR)), 1, 8))::BIGINT / 4294967296e0 >= 0.8 AS is_test
FROM (SELECT DISTINCT year FROM songs WHERE year <> 0)
