-- Profiles learned from `samples` (lang, text), and their answer on `texts` (text).
padded_words AS (
    SELECT lang, NULL AS text,
           ' ' || unnest(regexp_extract_all(lower(s.text), '\p{L}+')) || ' ' AS word
    FROM samples s
    WHERE lang IS NOT NULL
    UNION ALL
    SELECT NULL, text, ' ' || unnest(regexp_extract_all(lower(text), '\p{L}+')) || ' '
    FROM (SELECT DISTINCT text FROM texts)
),
word_grams AS (
    SELECT word,
           unnest(flatten([[word[i:i + n - 1] FOR i IN range(1, length(word) - n + 2)]
                           FOR n IN [1, 2, 3]])) AS gram
    FROM (SELECT DISTINCT word FROM padded_words)
),
gram_counts AS (
    SELECT lang, gram, count(*) AS n
    FROM padded_words JOIN word_grams USING (word)
    WHERE lang IS NOT NULL AND gram <> ' '
    GROUP BY lang, gram
),
chosen_grams AS (
    SELECT DISTINCT gram
    FROM gram_counts
    QUALIFY row_number() OVER (PARTITION BY lang ORDER BY n DESC, gram) <= 1000
),
profiles AS (
    SELECT lang, gram, n, ln((n + 1) / sum(n + 1) OVER (PARTITION BY lang)) AS weight
    FROM (
        SELECT lang, gram, coalesce(n, 0) AS n
        FROM (
            SELECT gram, unnest((SELECT list(DISTINCT lang) FROM gram_counts)) AS lang
            FROM chosen_grams
        )
        LEFT JOIN gram_counts USING (lang, gram)
    )
),
word_scores AS (
    SELECT word, lang, sum(round(weight * 1000000)::BIGINT) AS score, count(*) AS n_grams
    FROM word_grams JOIN profiles USING (gram)
    GROUP BY word, lang
),
profile_answers AS (
    SELECT text, s.lang, sum(score)::BIGINT AS score, sum(n_grams)::BIGINT AS n_grams
    FROM padded_words JOIN word_scores s USING (word)
    WHERE text IS NOT NULL
    GROUP BY text, s.lang
    QUALIFY row_number() OVER (PARTITION BY text ORDER BY sum(score) DESC, s.lang) = 1
)
