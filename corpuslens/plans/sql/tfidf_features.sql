WITH posts AS (FROM tweets),
-- include text
-- include corpus
-- include buckets
SELECT tweet_id, collected_at, bucket, count(*)::INT AS tf,
       tf * ln(((SELECT count(*) FROM corpus) + 1) / (count(*) OVER (PARTITION BY bucket) + 1))
           AS weight
FROM corpus JOIN bucket_uses USING (row_id)
GROUP BY row_id, tweet_id, collected_at, bucket
