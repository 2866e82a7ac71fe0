WITH posts AS (FROM tweets),
-- include text
SELECT tweet_id, collected_at, cleaned FROM numbered JOIN cleaned_texts USING (row_id)
