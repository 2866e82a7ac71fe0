WITH
-- include exports
, header AS (
    SELECT f FROM split_records WHERE place = 1 GROUP BY f ORDER BY count(*) DESC, f LIMIT 1
),
usable_values AS (
    SELECT v.*
    FROM checked_values v JOIN split_records r USING (file_id, place)
    WHERE place > 1
      AND len(r.f) = (SELECT len(f) FROM header)
      AND r.f IS DISTINCT FROM (SELECT f FROM header)
)
SELECT position::INT AS position, column_name,
       CASE WHEN bool_and(is_int) THEN 'int'
            WHEN bool_and(is_bigint) THEN 'bigint'
            WHEN bool_and(is_double) THEN 'double'
            WHEN bool_and(is_timestamp) THEN 'timestamp'
            ELSE 'string' END AS data_type,
       count(value) AS n_values
FROM (SELECT unnest(f) AS column_name, generate_subscripts(f, 1) AS position FROM header)
LEFT JOIN usable_values USING (position)
GROUP BY ALL
