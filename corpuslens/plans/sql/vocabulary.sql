WITH posts AS (FROM tweets),
-- include text
SELECT (row_number() OVER (ORDER BY count(*) DESC, term) - 1)::INT AS term_id,
       term, count(*) AS n, count(DISTINCT row_id) AS df
FROM term_uses
GROUP BY term
QUALIFY term_id < 262144
