WITH posts AS (FROM tweets),
-- include text
SELECT tweet_id, collected_at, (place - 1)::INT AS position, token
FROM numbered JOIN clean_tokens USING (row_id)
