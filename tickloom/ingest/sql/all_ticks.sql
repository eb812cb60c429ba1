SELECT * FROM ticks UNION ALL BY NAME SELECT * FROM new_ticks
