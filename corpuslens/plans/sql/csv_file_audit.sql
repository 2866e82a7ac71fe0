WITH
-- include exports
SELECT file_id,
       count(f) AS n_records,
       count(f) FILTER (reason = 'wrong_width') AS n_wrong_width,
       count(f) FILTER (reason = 'bad_value') AS n_bad_value,
       count(f) FILTER (reason IS NULL) AS n_good,
       count(f) FILTER (reason IS NULL AND list_count(f) = 15 AND 'NaN' NOT IN (f[11], f[12]))
           AS n_complete
FROM tweet_exports LEFT JOIN checked_records USING (file_id)
GROUP BY file_id
