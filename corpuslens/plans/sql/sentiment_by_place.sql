WITH posts AS (FROM tweets),
-- include text
-- include corpus
SELECT country, province,
       count(*) AS n_rows,
       count(*) FILTER (lang = 'en') AS n_english,
       count(*) FILTER (lang = 'en' AND sentiment = 1) AS n_positive,
       n_positive / nullif(n_english, 0) AS positive_share
FROM complete JOIN sentiments USING (row_id) LEFT JOIN languages USING (row_id)
GROUP BY country, province
