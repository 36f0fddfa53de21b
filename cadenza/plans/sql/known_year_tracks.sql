SELECT * FROM songs WHERE year <> 0
