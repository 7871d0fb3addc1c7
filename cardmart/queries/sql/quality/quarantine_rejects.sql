-- uses: screened_records, mask_card_numbers
SELECT id_registro, 1 + row_number() OVER (ORDER BY id_registro) AS fila_origen, motivo_rechazo, nombre_cliente,
    card_masked AS numero_enmascarado, fecha_transaccion, nombre_comercio, categoria_comercio, departamento, ciudad,
    monto_transaccion
FROM screened_records JOIN mask_card_numbers USING (id_registro)
QUALIFY motivo_rechazo IS NOT NULL
