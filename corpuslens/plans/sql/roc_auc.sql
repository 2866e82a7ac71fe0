WITH posts AS (FROM rated_tweets),
-- include text
-- include ratings
-- The area equals the Mann-Whitney statistic, which follows from the ranks of the label-1 rows.
, ranked AS (
    SELECT label,
           rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS place
    FROM answers
)
SELECT count(*) FILTER (label = 1) AS n_label1,
       count(*) FILTER (label = 0) AS n_label0,
       (sum(place * label) - n_label1 * (n_label1 + 1) / 2) / nullif(n_label1 * n_label0, 0) AS auc
FROM ranked
