WITH posts AS (FROM tweets),
-- include text
-- include corpus
, shares AS (
    SELECT sentiment, term, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY sentiment) AS probability,
           sum(count(*)) OVER (PARTITION BY term) / sum(count(*)) OVER () AS term_share,
           0.6 * ln(probability) + 0.4 * ln(probability / term_share) AS relevance
    FROM corpus JOIN sentiments USING (row_id) JOIN term_uses USING (row_id)
    GROUP BY sentiment, term
)
SELECT sentiment,
       row_number() OVER (PARTITION BY sentiment ORDER BY relevance DESC, term)::INT AS rank,
       term, n, probability, term_share, relevance
FROM shares
QUALIFY rank <= 10
