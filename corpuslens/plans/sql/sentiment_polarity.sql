WITH posts AS (FROM tweets),
-- include text
SELECT tweet_id, collected_at, hits, polarity FROM numbered LEFT JOIN sentiments USING (row_id)
