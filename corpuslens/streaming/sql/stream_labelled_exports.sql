WITH
-- include exports
, posts AS (FROM exported),
-- include text
-- include corpus
SELECT tweet_id, collected_at, created_at, polarity, merged AS sentiment, terms
FROM corpus JOIN sentiments USING (row_id) JOIN term_lists USING (row_id)
