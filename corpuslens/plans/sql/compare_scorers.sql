WITH rated AS (FROM rated_tweets WHERE tweet IS NOT NULL AND rating IS NOT NULL),
posts AS (
    SELECT '' AS variant, rating, tweet FROM rated
    UNION ALL
    SELECT '_cleaned', rating, regexp_replace(tweet, '[^[:alpha:][:space:]]', '', 'g') FROM rated
),
-- include text
, totals AS (
    SELECT variant, (rating <> 1)::INT AS label,
           coalesce(sum(score), 0) AS modified, coalesce(sum(milli), 0) AS plain
    FROM numbered LEFT JOIN lexicon_hits USING (row_id)
    GROUP BY row_id, variant, rating
),
predicted AS (
    SELECT 'modified' || variant AS grp, label, (modified <= 0)::INT AS prediction FROM totals
    UNION ALL
    SELECT 'plain' || variant, label, (plain <= 0)::INT FROM totals
)
-- include metrics
SELECT own.grp AS model, own.n_rows, own.accuracy, own.f1, own.weighted_f1,
       100 * (own.accuracy - plain.accuracy) AS accuracy_gain, own.f1 - plain.f1 AS f1_gain
FROM metrics own
LEFT JOIN metrics plain
    ON plain.grp = replace(own.grp, 'modified', 'plain') AND plain.grp <> own.grp
