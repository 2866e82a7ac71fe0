WITH posts AS (FROM tweets),
-- include text
-- include corpus
SELECT tweet_id, collected_at, merged AS sentiment, (merged - 1)::DOUBLE AS label, cleaned, terms
FROM corpus
JOIN sentiments USING (row_id)
JOIN cleaned_texts USING (row_id)
JOIN term_lists USING (row_id)
