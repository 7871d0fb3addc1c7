-- uses: feed_cells
SELECT id_registro,
    max(key) FILTER (name = 'nombre_cliente') AS cliente_key,
    max(key) FILTER (name = 'nombre_comercio') AS comercio_key,
    max(key) FILTER (name = 'departamento') AS departamento_key,
    max(key) FILTER (name = 'ciudad') AS ciudad_key
FROM feed_cells GROUP BY id_registro
