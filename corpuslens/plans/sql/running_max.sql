SELECT tweet_id, created_at, likes,
       max(likes) OVER (ORDER BY created_at NULLS FIRST) AS max_likes,
       coalesce(likes = max_likes, false) AS is_record
FROM tweets
