WITH posts AS (SELECT doc_id, text AS tweet, lang AS declared FROM documents),
-- include text
, weighted AS (
    SELECT doc_id, term, count(*)::INT AS tf, count(*) OVER (PARTITION BY term) AS df,
           tf * ln(((SELECT count(*) FROM documents) + 1) / (df + 1)) AS weight
    FROM numbered JOIN term_uses USING (row_id)
    GROUP BY doc_id, term
)
SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY weight DESC, term)::INT AS rank,
       term, tf, df, weight
FROM weighted
QUALIFY rank <= 10
