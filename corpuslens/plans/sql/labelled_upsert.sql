WITH
-- include exports
, posts AS (
    FROM (FROM tweets UNION ALL FROM exported)
    WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
    QUALIFY row_number() OVER (
        PARTITION BY tweet_id ORDER BY collected_at DESC, likes DESC, tweet DESC
    ) = 1
),
-- include text
SELECT tweet_id, collected_at, likes, tweet, lang, sentiment
FROM numbered JOIN sentiments USING (row_id) LEFT JOIN languages USING (row_id)
