-- uses: catalog_rows
WITH trimmed AS (
    SELECT name, id, regexp_replace(COLUMNS(['label', 'detail']), '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')
    FROM catalog_rows
)
SELECT 'dim_' || name AS table_name, id,
    CASE WHEN lower(label) NOT IN ('', 'null', 'none', 'nan') THEN label END AS label,
    CASE WHEN lower(detail) NOT IN ('', 'null', 'none', 'nan') THEN detail END AS detail
FROM trimmed
