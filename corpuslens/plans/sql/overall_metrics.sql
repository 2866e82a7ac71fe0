WITH posts AS (FROM rated_tweets),
-- include text
-- include ratings
, predicted AS (
    SELECT coalesce(lang, 'und') AS grp, label, prediction
    FROM answers LEFT JOIN languages USING (row_id)
)
-- include metrics
SELECT grp AS lang, n_rows, accuracy, f1, weighted_f1 FROM metrics
