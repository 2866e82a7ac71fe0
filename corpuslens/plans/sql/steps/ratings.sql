-- The lexicon's answer beside each human rating. Follows the text steps.
, answers AS (
    SELECT row_id, (rating <> 1)::INT AS label, merged - 1 AS prediction, 0 - polarity AS score
    FROM numbered JOIN sentiments USING (row_id)
    WHERE rating IS NOT NULL
)
