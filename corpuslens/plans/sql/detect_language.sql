WITH posts AS (FROM tweets),
-- include text
SELECT tweet_id, collected_at, lang, coalesce(votes, 0) AS votes
FROM numbered LEFT JOIN languages USING (row_id)
