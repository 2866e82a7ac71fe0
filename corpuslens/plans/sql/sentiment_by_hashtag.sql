WITH posts AS (FROM tweets),
-- include text
-- include corpus
, tagged AS (
    SELECT user_id, sentiment,
           unnest(list_distinct(regexp_extract_all(lower(tweet), '#([\p{L}0-9_]+)', 1))) AS hashtag
    FROM corpus JOIN sentiments USING (row_id)
)
SELECT hashtag,
       count(*) AS n_rows,
       count(*) FILTER (sentiment = 1) AS n_positive,
       count(*) FILTER (sentiment = 0) AS n_neutral,
       count(*) FILTER (sentiment = 2) AS n_negative,
       count(DISTINCT user_id) AS n_users
FROM tagged
GROUP BY hashtag
