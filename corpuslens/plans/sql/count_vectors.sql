WITH posts AS (FROM tweets),
-- include text
, vocabulary AS (
    SELECT term, (row_number() OVER (ORDER BY count(*) DESC, term) - 1)::INT AS term_id
    FROM term_uses
    GROUP BY term
    QUALIFY term_id < 262144
)
SELECT tweet_id, collected_at, term_id, count(*)::INT AS tf
FROM numbered JOIN term_uses USING (row_id) JOIN vocabulary USING (term)
GROUP BY row_id, tweet_id, collected_at, term_id
