WITH posts AS (FROM tweets),
-- include text
-- include buckets
SELECT bucket, count(*) AS n_terms, sum(uses)::BIGINT AS n,
       first(term ORDER BY uses DESC, term) AS top_term, max(uses) / sum(uses) AS top_share
FROM (SELECT bucket, term, count(*) AS uses FROM bucket_uses GROUP BY bucket, term)
GROUP BY bucket
