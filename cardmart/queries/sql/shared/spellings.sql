-- Every text of the feed, the synonyms and the catalogs, and every tidied one, with its readings.
WITH written AS (
    SELECT text FROM (UNPIVOT transacciones ON COLUMNS(* EXCLUDE (id_registro, fecha_lote)) INTO NAME name VALUE text)
    UNION SELECT etiqueta FROM sinonimos
    UNION SELECT unnest([nombre_departamento, pais]) FROM dim_departamento
    UNION SELECT nombre_ciudad FROM dim_ciudad
    UNION SELECT descripcion FROM dim_estado_civil
    UNION SELECT nombre FROM dim_profesion
    UNION SELECT nombre_categoria FROM dim_categoria_tarjeta
    UNION SELECT nombre_categoria FROM dim_categoria_comercio
), texts AS (
    SELECT DISTINCT unnest([text, trim(regexp_replace(text, '[\t-\r\x{85}\p{Z}]+', ' ', 'g'))]) AS text FROM written
), squeezed AS (
    SELECT text,
        trim(regexp_replace(text, '[\t-\r\x{85}\p{Z}]+', ' ', 'g')) AS squeezed,
        text IN ('', '#N/A', '#N/A N/A', '#NA', '<NA>', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'None', 'NaN', 'nan',
            '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') AS is_marker
    FROM texts
)
SELECT text, is_marker,
    regexp_replace(text, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS trimmed,
    if(is_marker OR lower(squeezed) IN ('', 'nan', 'null', 'none', 'n/a', 'na'), NULL, squeezed) AS tidy,
    lower(strip_accents(tidy)) AS key
FROM squeezed
