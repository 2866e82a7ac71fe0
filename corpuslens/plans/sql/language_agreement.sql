WITH posts AS (FROM tweets),
-- include text
, samples AS (FROM language_samples),
texts AS (SELECT tweet AS text FROM tweets),
-- include profiles
, pairs AS (
    SELECT coalesce(l.lang, 'und') AS by_stop_words, coalesce(p.lang, 'und') AS by_profiles,
           count(*) AS n_rows
    FROM numbered LEFT JOIN languages l USING (row_id) LEFT JOIN profile_answers p ON text = tweet
    GROUP BY ALL
)
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY by_stop_words) AS share FROM pairs
