WITH posts AS (FROM tweets),
-- include text
-- include corpus
SELECT to_timestamp(floor(epoch(created_at) / 3600) * 3600) AS hour_start,
       sentiment, count(*) AS n_rows
FROM corpus JOIN sentiments USING (row_id)
GROUP BY ALL
