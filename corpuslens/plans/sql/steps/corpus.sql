-- The complete posts and the English ones among them. Follows the text steps.
, complete AS (
    FROM numbered WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
),
corpus AS (
    FROM complete WHERE row_id IN (SELECT row_id FROM languages WHERE lang = 'en')
)
