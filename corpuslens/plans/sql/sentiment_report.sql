WITH
-- include exports
, posts AS (FROM exported),
-- include text
-- include corpus
SELECT 'complete' AS stage, sentiment, count(*) AS n_rows
FROM complete JOIN sentiments USING (row_id)
GROUP BY sentiment
UNION ALL
SELECT 'english', merged, count(*)
FROM corpus JOIN sentiments USING (row_id)
GROUP BY merged
