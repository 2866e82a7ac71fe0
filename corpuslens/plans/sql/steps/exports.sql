-- The records of `tweet_exports`. Splitting a file at its quotes leaves the unquoted stretches in
-- the odd places; there, line ends become chr(30) and commas chr(31). chr(29) marks quoted text.
marked_files AS (
    SELECT file_id,
           string_split(content, '"') AS parts,
           list_transform(parts, lambda part, i: CASE
               WHEN i % 2 = 0 THEN chr(29) || part
               WHEN part = '' AND i > 1 AND i < len(parts) THEN '"'
               ELSE replace(regexp_replace(part, '\r?\n', chr(30), 'g'), ',', chr(31))
           END).array_to_string('').string_split(chr(30)).list_filter(lambda r: r <> '') AS records
    FROM tweet_exports
),
split_records AS (
    SELECT file_id, place,
           replace(record, chr(29), '').string_split(chr(31))
               .list_transform(lambda value: nullif(value, '')) AS f
    FROM (
        SELECT file_id, unnest(records) AS record, generate_subscripts(records, 1) AS place
        FROM marked_files
    )
),
checked_values AS (
    SELECT file_id, place, position, value,
           regexp_full_match(value, '[+-]?\d+') AND try_cast(value AS INT) IS NOT NULL AS is_int,
           regexp_full_match(value, '[+-]?\d+')
               AND try_cast(value AS BIGINT) IS NOT NULL AS is_bigint,
           regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN') AS is_double,
           regexp_full_match(value, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
               AND try_cast(value AS TIMESTAMP) IS NOT NULL AS is_timestamp
    FROM (
        SELECT file_id, place, unnest(f) AS value, generate_subscripts(f, 1) AS position
        FROM split_records
    )
    WHERE value IS NOT NULL
),
misfits AS (
    SELECT DISTINCT file_id, place, true AS has_misfit
    FROM checked_values
    WHERE (position IN (1, 4, 5, 7, 9) AND NOT is_bigint)
       OR (position IN (11, 12) AND NOT is_double)
       OR (position IN (2, 15) AND NOT is_timestamp)
),
checked_records AS MATERIALIZED (
    SELECT file_id, f,
           CASE WHEN len(f) <> 15 THEN 'wrong_width' WHEN has_misfit THEN 'bad_value' END AS reason
    FROM split_records LEFT JOIN misfits USING (file_id, place)
    WHERE place > 1
),
exported AS (
    SELECT f[1]::BIGINT AS tweet_id, (f[2] || '+00')::TIMESTAMPTZ AS created_at, f[3] AS tweet,
           f[4]::BIGINT AS likes, f[5]::BIGINT AS retweet_count, f[6] AS source,
           f[7]::BIGINT AS user_id, f[8] AS user_screen_name, f[9]::BIGINT AS user_followers_count,
           f[10] AS user_location, f[11]::DOUBLE AS lat, f[12]::DOUBLE AS lon, f[13] AS country,
           f[14] AS province, (f[15] || '+00')::TIMESTAMPTZ AS collected_at
    FROM checked_records
    WHERE reason IS NULL
)
