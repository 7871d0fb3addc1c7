-- uses: label_cells
PIVOT label_cells ON name IN (
    genero, estado_civil, profesion, tipo_tarjeta, categoria_tarjeta, categoria_comercio, departamento, ciudad,
    estado_transaccion, canal_transaccion
) USING max(label) GROUP BY id_registro
