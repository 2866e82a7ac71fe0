WITH samples AS (FROM language_samples),
texts AS (SELECT text FROM language_samples LIMIT 0),
-- include profiles
SELECT lang, gram, n, weight FROM profiles
