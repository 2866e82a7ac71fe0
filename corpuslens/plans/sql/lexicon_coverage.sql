WITH posts AS (FROM tweets),
-- include text
-- include corpus
SELECT coalesce(lang, 'und') AS lang,
       count(*) AS n_rows,
       count(*) FILTER (hits = 0) AS n_no_hit,
       count(*) FILTER (hits > 0 AND polarity = 0) AS n_zero,
       count(*) FILTER (polarity > 0) AS n_positive,
       count(*) FILTER (polarity < 0) AS n_negative,
       (n_rows - n_no_hit) / n_rows AS hit_share,
       n_no_hit / nullif(n_rows - n_positive, 0) AS unscored_share
FROM complete JOIN sentiments USING (row_id) LEFT JOIN languages USING (row_id)
GROUP BY 1
