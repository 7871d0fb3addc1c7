-- The rows of all seven catalogs as they are kept. `name` is the table's name without its prefix.
SELECT 'departamento' AS name, id_departamento AS id, nombre_departamento AS label, pais AS detail FROM dim_departamento
UNION ALL SELECT 'ciudad', id_ciudad, nombre_ciudad, id_departamento::VARCHAR FROM dim_ciudad
UNION ALL SELECT 'estado_civil', id_estado_civil, descripcion, NULL FROM dim_estado_civil
UNION ALL SELECT 'profesion', id_profesion, nombre, sector FROM dim_profesion
UNION ALL SELECT 'categoria_tarjeta', id_categoria_tarjeta, nombre_categoria, nivel_beneficio FROM dim_categoria_tarjeta
UNION ALL SELECT 'categoria_comercio', id_categoria_comercio, nombre_categoria, tipo_gasto FROM dim_categoria_comercio
UNION ALL SELECT 'trimestre', id_trimestre, numero_trimestre::VARCHAR, descripcion FROM dim_trimestre
