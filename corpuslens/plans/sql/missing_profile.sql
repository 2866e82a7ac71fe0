WITH blanked AS (
    SELECT * REPLACE (if(isnan(lat), NULL, lat) AS lat, if(isnan(lon), NULL, lon) AS lon)
    FROM tweets
),
gaps AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM blanked)
    ON COLUMNS(*) INTO NAME column_name VALUE n_missing
)
SELECT column_name, n_missing,
       100 * n_missing / (SELECT nullif(count(*), 0) FROM tweets) AS pct_missing
FROM gaps
