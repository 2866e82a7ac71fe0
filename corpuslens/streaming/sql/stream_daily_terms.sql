WITH posts AS (FROM tweets),
-- include text
-- include corpus
SELECT make_timestamp(epoch_us(created_at))::DATE AS day,
       row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, term)::INT AS rank,
       term, count(*) AS n, count(*) / max(count(*)) OVER (PARTITION BY day) AS size
FROM corpus JOIN term_uses USING (row_id)
GROUP BY day, term
QUALIFY rank <= 500
