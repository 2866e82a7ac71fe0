WITH posts AS (FROM tweets),
-- include text
-- include buckets
SELECT tweet_id, collected_at, bucket, count(*)::INT AS tf
FROM numbered JOIN bucket_uses USING (row_id)
GROUP BY row_id, tweet_id, collected_at, bucket
