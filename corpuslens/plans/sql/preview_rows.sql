SELECT row_number() OVER (ORDER BY tweet_id, collected_at, tweet NULLS FIRST)::INT AS position,
       tweet_id, collected_at, tweet
FROM tweets
QUALIFY position <= 5
