SELECT * FROM tweets WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
