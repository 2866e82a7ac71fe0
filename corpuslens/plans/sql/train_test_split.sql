SELECT tweet_id, collected_at,
       if(('0x' || md5('split:42:' || tweet_id)[:8])::BIGINT < 0.7 * 4294967296,
          'train', 'test') AS side,
       if(side = 'train', ('0x' || md5('fold:42:' || tweet_id)[:8])::BIGINT % 10, NULL)::INT AS fold
FROM tweets
