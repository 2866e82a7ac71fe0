WITH posts AS (FROM tweets),
-- include text
-- include corpus
SELECT row_number() OVER (ORDER BY count(*) DESC, term)::INT AS rank,
       term, count(*) AS n, count(*) / max(count(*)) OVER () AS size
FROM corpus JOIN term_uses USING (row_id)
GROUP BY term
QUALIFY rank <= 500
