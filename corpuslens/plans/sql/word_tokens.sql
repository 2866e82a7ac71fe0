WITH posts AS (FROM tweets),
-- include text
SELECT tweet_id, collected_at,
       coalesce(array_to_string(c.words, ' '), '') AS words, len(c.words)::INT AS n_words
FROM numbered JOIN cleaned_texts c USING (row_id)
