-- uses: feed_cells, title_cased
WITH cased AS (
    SELECT id_registro, name, if(tidy IN (upper(tidy), lower(tidy)), coalesce(titled, tidy), tidy) AS cased
    FROM feed_cells LEFT JOIN title_cased ON plain = tidy
    WHERE name LIKE 'nombre%'
), fixed AS (
    SELECT id_registro, name, CASE cased
        WHEN 'Mcdonald''S' THEN 'McDonald''s' WHEN 'Pos' THEN 'POS' WHEN 'App Móvil' THEN 'App móvil' ELSE cased
    END AS value
    FROM cased
)
PIVOT fixed ON name IN (nombre_cliente, nombre_comercio) USING max(value) GROUP BY id_registro
