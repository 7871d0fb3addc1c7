-- Each label cell with its configured label and that label's match key.
-- uses: feed_cells, spellings
SELECT id_registro, name, coalesce(etiqueta, cell.tidy) AS label, if(etiqueta IS NULL, cell.key, spelling.key) AS label_key
FROM feed_cells AS cell
LEFT JOIN sinonimos ON columna = name AND variante = cell.key
LEFT JOIN spellings AS spelling ON spelling.text = etiqueta
WHERE name IN ('genero', 'estado_civil', 'profesion', 'tipo_tarjeta', 'categoria_tarjeta', 'categoria_comercio',
    'departamento', 'ciudad', 'estado_transaccion', 'canal_transaccion')
