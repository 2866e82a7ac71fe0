WITH posts AS (FROM tweets),
-- include text
SELECT tweet_id, collected_at, terms, n_terms, (len(tokens) - n_terms)::INT AS n_removed
FROM numbered JOIN term_lists USING (row_id) JOIN cleaned_texts USING (row_id)
