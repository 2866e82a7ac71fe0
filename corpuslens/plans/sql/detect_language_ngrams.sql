WITH samples AS (FROM language_samples),
texts AS (SELECT tweet AS text FROM tweets),
-- include profiles
SELECT tweet_id, collected_at, lang, score, coalesce(n_grams, 0) AS n_grams
FROM tweets LEFT JOIN profile_answers ON text = tweet
