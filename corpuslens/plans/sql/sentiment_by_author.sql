WITH posts AS (FROM tweets),
-- include text
-- include corpus
SELECT user_id,
       count(*) AS n_rows,
       count(DISTINCT tweet_id) AS n_tweets,
       count(*) FILTER (sentiment = 1) AS n_positive,
       n_positive / n_rows AS positive_share,
       n_rows / (SELECT count(*) FROM corpus) AS corpus_share
FROM corpus JOIN sentiments USING (row_id)
GROUP BY user_id
