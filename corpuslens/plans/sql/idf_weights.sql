WITH posts AS (FROM tweets),
-- include text
-- include buckets
SELECT bucket, df, n_docs, ln((n_docs + 1) / (df + 1)) AS idf
FROM (
    SELECT bucket, count(DISTINCT row_id) AS df, (SELECT count(*) FROM posts) AS n_docs
    FROM all_buckets LEFT JOIN bucket_uses USING (bucket)
    GROUP BY bucket
)
