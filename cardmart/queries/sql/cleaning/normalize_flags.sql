-- uses: feed_cells, number_cells
SELECT id_registro,
    CASE
        WHEN key IN ('1', 'true', 'si', 'fraude') THEN 1
        WHEN key IN ('0', 'false', 'no', 'normal') THEN 0
        ELSE coalesce(TRY_CAST(trunc(value) AS INT), 0)
    END AS es_fraude,
    if(lower(trimmed) IN ('1', 'true', 'si', 'yes'), 1, 0) AS report_flag,
    if(lower(text) IN ('1', 'true', 'si', 'yes'), 1, 0) AS kpi_flag
FROM feed_cells JOIN number_cells USING (id_registro, name)
WHERE name = 'es_fraude'
