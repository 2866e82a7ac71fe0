WITH posts AS (FROM tweets),
-- include text
-- include corpus
, texts AS (
    FROM sentiments WHERE row_id IN (SELECT min(row_id) FROM corpus GROUP BY tweet)
),
words AS (
    SELECT token AS term,
           count(DISTINCT row_id) FILTER (polarity > 0) AS n_positive,
           count(DISTINCT row_id) FILTER (polarity < 0) AS n_negative
    FROM texts JOIN raw_tokens USING (row_id)
    GROUP BY token
),
leanings AS (
    SELECT *,
           n_positive::HUGEINT * (SELECT count(*) FROM texts WHERE polarity < 0) AS up,
           n_negative::HUGEINT * (SELECT count(*) FROM texts WHERE polarity > 0) AS down
    FROM words
)
SELECT term, milli, false AS is_new,
       coalesce(n_positive, 0) AS n_positive, coalesce(n_negative, 0) AS n_negative
FROM sentiment_lexicon LEFT JOIN words USING (term)
UNION ALL
SELECT term, (1000 * (up - down) // (up + down))::INT, true, n_positive, n_negative
FROM leanings
WHERE n_positive + n_negative >= 20 AND up + down > 0 AND 2 * abs(up - down) >= up + down
  AND term NOT IN (SELECT term FROM sentiment_lexicon)
  AND term NOT IN (SELECT term FROM sentiment_modifiers)
  AND term NOT IN (SELECT word FROM stop_words WHERE lang = 'en')
