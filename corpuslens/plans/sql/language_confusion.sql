WITH posts AS (SELECT doc_id, text AS tweet, lang AS declared FROM documents),
-- include text
, pairs AS (
    SELECT coalesce(declared, 'und') AS declared, coalesce(lang, 'und') AS detected,
           count(*) AS n_docs
    FROM numbered LEFT JOIN languages USING (row_id)
    GROUP BY ALL
)
SELECT *, n_docs / sum(n_docs) OVER (PARTITION BY declared) AS share FROM pairs
