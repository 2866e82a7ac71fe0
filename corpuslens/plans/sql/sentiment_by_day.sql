WITH posts AS (FROM tweets),
-- include text
-- include corpus
SELECT make_timestamp(epoch_us(created_at))::DATE AS day,
       count(*) AS n_rows,
       count(*) FILTER (sentiment = 1) AS n_positive,
       count(*) FILTER (sentiment = 0) AS n_neutral,
       count(*) FILTER (sentiment = 2) AS n_negative,
       n_positive / n_rows AS positive_share,
       avg(polarity) AS mean_polarity
FROM corpus JOIN sentiments USING (row_id)
GROUP BY day
