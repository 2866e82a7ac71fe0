WITH divided AS (
    SELECT lang, text,
           ('0x' || md5('split:42:' || sample_id)[:8])::BIGINT < 0.7 * 4294967296 AS in_train
    FROM language_samples
    WHERE lang IS NOT NULL AND text IS NOT NULL
),
samples AS (FROM divided WHERE in_train),
texts AS (FROM divided WHERE NOT in_train),
-- include profiles
SELECT d.lang,
       count(*) AS n_samples,
       count(*) FILTER (NOT in_train) AS n_test,
       count(*) FILTER (NOT in_train AND v.lang = d.lang) AS n_correct,
       n_correct / nullif(n_test, 0) AS recall
FROM divided d LEFT JOIN profile_answers v USING (text)
GROUP BY d.lang
