WITH
-- include exports
, posts AS (
    SELECT tweet, true AS is_old FROM tweets UNION ALL SELECT tweet, false FROM exported
),
-- include text
-- include buckets
, frequencies AS (
    SELECT bucket,
           count(DISTINCT row_id) AS df,
           count(DISTINCT row_id) FILTER (is_old) AS old_df,
           (SELECT count(*) FROM numbered) AS n_docs,
           (SELECT count(*) FROM tweets) AS old_docs
    FROM all_buckets LEFT JOIN (bucket_uses JOIN numbered USING (row_id)) USING (bucket)
    GROUP BY bucket
)
SELECT bucket, df, n_docs,
       ln((old_docs + 1) / (old_df + 1)) AS idf_before, ln((n_docs + 1) / (df + 1)) AS idf
FROM frequencies
