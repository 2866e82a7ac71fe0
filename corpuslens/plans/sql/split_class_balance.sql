WITH posts AS (FROM tweets),
-- include text
-- include corpus
SELECT merged AS sentiment,
       count(*) AS n_rows,
       n_rows / (SELECT count(*) FROM corpus) AS share,
       count(*) FILTER (('0x' || md5('split:42:' || tweet_id)[:8])::BIGINT < 0.7 * 4294967296)
           AS n_train,
       n_rows - n_train AS n_test
FROM corpus JOIN sentiments USING (row_id)
GROUP BY merged
