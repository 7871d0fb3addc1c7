-- uses: feed_cells, title_cased, normalize_dates
WITH labels AS (
    SELECT id_registro, name, if(text IS NULL OR is_marker, 'Desconocido', coalesce(titled, trimmed)) AS value
    FROM feed_cells LEFT JOIN title_cased ON plain = trimmed
), bare AS (
    SELECT id_registro, name, replace(replace(trimmed, '$', ''), ' ', '') AS s
    FROM feed_cells WHERE name IN ('monto_transaccion', 'impuesto', 'ingresos_mensuales')
), marked AS (
    SELECT id_registro, name, CASE
        WHEN NOT (contains(s, ',') AND contains(s, '.')) THEN replace(s, ',', '.')
        WHEN strpos(reverse(s), ',') < strpos(reverse(s), '.') THEN replace(replace(s, '.', ''), ',', '.')
        ELSE replace(s, ',', '')
    END AS s
    FROM bare
), numbers AS (
    SELECT id_registro, name,
        coalesce(TRY_CAST(regexp_extract(s, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DECIMAL(24,6)), 0) AS value
    FROM marked
)
SELECT l.*, n.* EXCLUDE (id_registro),
    strftime(fecha_transaccion, '%Y-%m') AS month,
    year(fecha_transaccion) || 'Q' || quarter(fecha_transaccion) AS quarter
FROM (
    PIVOT labels ON name IN (
        genero, estado_civil, profesion, categoria_tarjeta, nombre_comercio, categoria_comercio, departamento, ciudad,
        canal_transaccion
    ) USING max(value) GROUP BY id_registro
) AS l
JOIN (
    PIVOT numbers ON name IN (monto_transaccion, impuesto, ingresos_mensuales) USING max(value) GROUP BY id_registro
) AS n USING (id_registro)
JOIN normalize_dates USING (id_registro)
