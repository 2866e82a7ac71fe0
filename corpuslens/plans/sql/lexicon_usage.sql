WITH posts AS (FROM tweets),
-- include text
SELECT term,
       count(score) AS hits,
       count(DISTINCT row_id) AS n_rows,
       count(*) FILTER (factor < 0) AS n_negated,
       coalesce(sum(score), 0)::BIGINT AS score_sum
FROM sentiment_lexicon LEFT JOIN lexicon_hits USING (term)
GROUP BY term
