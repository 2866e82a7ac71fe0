WITH samples AS (FROM language_samples),
texts AS (SELECT tweet AS text FROM tweets),
-- include profiles
SELECT *
FROM tweets
WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
  AND tweet IN (SELECT text FROM profile_answers WHERE lang = 'en')
