-- Language, sentiment, tokens and terms of `posts`, any relation with a `tweet` column.
numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, * FROM posts
),
raw_tokens AS (
    SELECT row_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM (
        SELECT row_id,
               regexp_extract_all(replace(lower(tweet), '’', ''''), '\p{L}+(?:''\p{L}+)?') AS tokens
        FROM numbered
    )
),
languages AS (
    SELECT row_id, lang, count(*)::INT AS votes
    FROM raw_tokens JOIN (SELECT DISTINCT word, lang FROM stop_words) ON word = token
    GROUP BY row_id, lang
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY count(*) DESC, lang) = 1
),
factors AS (
    SELECT row_id, token,
           coalesce(lag(pct) OVER text * coalesce(lag(pct, 2) OVER text, 100), 10000) AS factor
    FROM raw_tokens LEFT JOIN sentiment_modifiers ON term = token
    WINDOW text AS (PARTITION BY row_id ORDER BY place)
),
lexicon_hits AS (
    SELECT row_id, term, milli, factor,
           greatest(-10000000, least(10000000, milli::BIGINT * factor)) AS score
    FROM factors JOIN sentiment_lexicon ON term = token
),
sentiments AS (
    SELECT row_id,
           count(score)::INT AS hits,
           coalesce(sum(score)::DOUBLE / (count(score) * 10000000), 0) AS polarity,
           CASE WHEN polarity > 0 THEN 1 WHEN polarity = 0 THEN 0 ELSE 2 END AS sentiment,
           if(polarity > 0, 1, 2) AS merged
    FROM numbered LEFT JOIN lexicon_hits USING (row_id)
    WHERE tweet IS NOT NULL
    GROUP BY row_id
),
cleaned_texts AS (
    SELECT row_id,
           lower(regexp_replace(
               regexp_replace(tweet, '[^[:alpha:][:space:]]', '', 'g'), '[[:space:]]+', ' ', 'g'
           )) AS cleaned,
           list_filter(string_split(coalesce(cleaned, ''), ' '), lambda t: t <> '') AS tokens,
           list_filter(tokens, lambda t: length(t) BETWEEN 2 AND 15) AS words
    FROM numbered
),
clean_tokens AS (
    SELECT row_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM cleaned_texts
),
term_uses AS (
    SELECT row_id, token AS term, place
    FROM clean_tokens
    WHERE token NOT IN (SELECT lower(word) FROM stop_words WHERE lang = 'en')
),
term_lists AS (
    SELECT row_id,
           coalesce(string_agg(term, ' ' ORDER BY place), '') AS terms,
           count(term)::INT AS n_terms
    FROM numbered LEFT JOIN term_uses USING (row_id)
    GROUP BY row_id
)
