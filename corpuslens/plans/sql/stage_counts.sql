WITH posts AS (FROM tweets),
-- include text
-- include corpus
, stages AS (
    SELECT 'loaded' AS stage, count(*) AS n_rows FROM posts
    UNION ALL SELECT 'complete', count(*) FROM complete
    UNION ALL SELECT 'english', count(*) FROM corpus
)
SELECT stage, n_rows, n_rows / nullif(max(n_rows) OVER (), 0) AS share FROM stages
