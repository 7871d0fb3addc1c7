-- uses: label_cells, catalog_keys, normalize_dates
WITH matches AS (
    SELECT id_registro, name, id, detail FROM label_cells LEFT JOIN catalog_keys USING (name, label_key)
), labels AS (
    SELECT id_registro,
        max(id) FILTER (name = 'estado_civil') AS id_estado_civil,
        max(id) FILTER (name = 'profesion') AS id_profesion,
        max(id) FILTER (name = 'categoria_tarjeta') AS id_categoria_tarjeta,
        max(id) FILTER (name = 'categoria_comercio') AS id_categoria_comercio
    FROM matches GROUP BY id_registro
), cities AS (
    SELECT city.id_registro, max(city.id) AS id_ciudad
    FROM matches AS city
    JOIN matches AS province ON city.id_registro = province.id_registro AND city.detail = province.id::VARCHAR
    WHERE city.name = 'ciudad' AND province.name = 'departamento'
    GROUP BY ALL
), quarters AS (
    SELECT id_registro, quarter(fecha_transaccion)::INT AS trimestre_numero, max(id_trimestre) AS id_trimestre
    FROM normalize_dates LEFT JOIN dim_trimestre ON numero_trimestre = quarter(fecha_transaccion)
    GROUP BY ALL
)
SELECT * FROM labels JOIN quarters USING (id_registro) LEFT JOIN cities USING (id_registro)
