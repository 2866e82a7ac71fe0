WITH posts AS (FROM tweets),
-- include text
-- include corpus
, pairs AS (
    SELECT x.term || ' ' || y.term AS phrase,
           count(*) AS n,
           (sum(count(*)) OVER (PARTITION BY x.term))::DOUBLE AS a,
           (sum(count(*)) OVER (PARTITION BY y.term))::DOUBLE AS b,
           (sum(count(*)) OVER ())::DOUBLE AS total
    FROM corpus
    JOIN term_uses x USING (row_id)
    JOIN term_uses y ON y.row_id = x.row_id AND y.place = x.place + 1
    GROUP BY x.term, y.term
),
scored AS (
    SELECT phrase, n,
           2 * [[n, a, b], [a - n, a, total - b], [b - n, total - a, b],
                [total - a - b + n, total - a, total - b]]
               .list_filter(lambda cell: cell[1] > 0)
               .list_transform(lambda cell: cell[1] * ln(cell[1] * total / (cell[2] * cell[3])))
               .list_sum() AS score
    FROM pairs
    WHERE n * total > a * b
)
SELECT row_number() OVER (ORDER BY n DESC, phrase)::INT AS rank, phrase, n, score
FROM scored
WHERE score > 30
QUALIFY rank <= 500
