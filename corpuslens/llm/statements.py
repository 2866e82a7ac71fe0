"""DuckDB reference queries that define the expected output of two jobs independently of Spark."""

BEST_MATCHES_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scores AS (
    SELECT asking.vec_id AS query_id,
           found.vec_id,
           list_inner_product(asking.vector, found.vector)::BIGINT AS score
    FROM vectors AS asking JOIN vectors AS found ON asking.vec_id <> found.vec_id
    WHERE asking.vec_id % 100 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id,
       score
FROM scores
QUALIFY rank <= 10
"""

URL_VERDICTS_SQL = """
WITH rules (verdict, rule_host, rule_path) AS (
    VALUES ('block', 'net', '/'),
           ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'),
           ('allow', 'org', '/fr/')
),
addresses AS (
    SELECT row_number() OVER () AS row_id,
           page_id,
           translate(
               regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
               'abcdefghijklmnopqrstuvwxyz'
           ) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM addresses
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY length(rule) DESC) = 1
"""
