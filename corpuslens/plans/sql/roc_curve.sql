WITH posts AS (FROM rated_tweets),
-- include text
-- include ratings
SELECT row_number() OVER falling AS rank,
       score AS threshold,
       (sum(sum(label)) OVER falling)::BIGINT AS tp,
       (sum(sum(1 - label)) OVER falling)::BIGINT AS fp,
       tp / nullif(sum(sum(label)) OVER (), 0) AS tpr,
       fp / nullif(sum(sum(1 - label)) OVER (), 0) AS fpr
FROM answers
GROUP BY score
WINDOW falling AS (ORDER BY score DESC)
