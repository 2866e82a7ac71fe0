WITH posts AS (FROM rated_tweets),
-- include text
-- include ratings
, cells AS (
    SELECT count(*) FILTER (label = 1 AND prediction = 1) AS tp,
           count(*) FILTER (label = 0 AND prediction = 1) AS fp,
           count(*) FILTER (label = 1 AND prediction = 0) AS fn,
           count(*) FILTER (label = 0 AND prediction = 0) AS tn
    FROM answers
)
SELECT *,
       coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM (SELECT 1 AS label, tp, fp, fn, tn FROM cells UNION ALL SELECT 0, tn, fn, fp, tp FROM cells)
