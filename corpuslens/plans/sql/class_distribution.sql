WITH posts AS (FROM tweets),
-- include text
-- include corpus
SELECT 'loaded' AS stage, NULL::INT AS sentiment, count(*) AS n_rows FROM posts HAVING count(*) > 0
UNION ALL
SELECT 'complete', sentiment, count(*) FROM complete JOIN sentiments USING (row_id) GROUP BY ALL
UNION ALL
SELECT 'english', merged, count(*) FROM corpus JOIN sentiments USING (row_id) GROUP BY ALL
UNION ALL
SELECT if(('0x' || md5('split:42:' || tweet_id)[:8])::BIGINT < 0.7 * 4294967296, 'train', 'test'),
       merged, count(*)
FROM corpus JOIN sentiments USING (row_id)
GROUP BY ALL
