-- Each date cell with its date.
-- uses: feed_cells
WITH parts AS (
    SELECT id_registro, name, tidy, [TRY_CAST(n AS INT) FOR n IN regexp_extract_all(tidy, '\d+')] AS p,
        TRY(make_date(p[1], p[2], p[3])) AS year_first,
        TRY(make_date(p[3], p[2], p[1])) AS day_first,
        TRY(make_date(p[3], p[1], p[2])) AS month_first
    FROM feed_cells WHERE name LIKE 'fecha%'
), parsed AS (
    SELECT id_registro, name, tidy, CASE
        WHEN tidy.regexp_full_match('\d{4}-\d\d?-\d\d?|\d{4}/\d\d?/\d\d?') THEN year_first
        WHEN tidy.regexp_full_match('\d\d?/\d\d?/\d{4}') THEN coalesce(day_first, month_first)
        WHEN tidy.regexp_full_match('\d\d?-\d\d?-\d{4}') THEN coalesce(month_first, day_first)
        WHEN tidy.regexp_full_match('\d{4}-\d\d?-\d\d?[ T]\d\d?:\d\d?:\d\d?') AND p[4] < 24 AND p[5] < 60 AND p[6] < 60
            THEN year_first
        WHEN tidy.regexp_full_match('\d{8}') THEN TRY(make_date(tidy[1:4]::INT, tidy[5:6]::INT, tidy[7:8]::INT))
    END AS day
    FROM parts
)
SELECT id_registro, name, tidy, CASE WHEN year(day) BETWEEN 1678 AND 2261 THEN day END AS value FROM parsed
