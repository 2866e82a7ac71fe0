WITH posts AS (FROM tweets),
-- include text
SELECT tweet_id, collected_at, sentiment, merged, (merged - 1)::DOUBLE AS label
FROM numbered JOIN sentiments USING (row_id)
