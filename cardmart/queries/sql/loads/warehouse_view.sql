-- uses: keyed_transactions, dim_merchant, mask_card_numbers, load_catalogs
SELECT id_transaccion, nombre_cliente, genero, fecha_nacimiento, ingresos_mensuales, score_crediticio,
    marital.label AS estado_civil, job.label AS profesion, job.detail AS sector, card_masked AS numero_enmascarado,
    tipo_tarjeta, fecha_emision, fecha_vencimiento, limite_credito, tasa_interes, tier.label AS categoria_tarjeta,
    tier.detail AS nivel_beneficio, fecha_transaccion, quarter(fecha_transaccion)::INT AS numero_trimestre,
    dim_merchant.nombre_comercio, trade.label AS categoria_comercio, trade.detail AS tipo_gasto, city.label AS ciudad,
    province.label AS departamento, province.detail AS pais, monto_transaccion, interes_generado, descuento_aplicado,
    impuesto, monto_total, cuotas, saldo_anterior, saldo_posterior, pago_minimo, puntos_generados, cashback,
    es_fraude, estado_transaccion, canal_transaccion
FROM keyed_transactions AS t
JOIN dim_merchant USING (id_comercio)
JOIN mask_card_numbers USING (id_registro)
LEFT JOIN load_catalogs AS marital ON marital.table_name = 'dim_estado_civil' AND marital.id = id_estado_civil
LEFT JOIN load_catalogs AS job ON job.table_name = 'dim_profesion' AND job.id = id_profesion
LEFT JOIN load_catalogs AS tier ON tier.table_name = 'dim_categoria_tarjeta' AND tier.id = id_categoria_tarjeta
JOIN load_catalogs AS trade ON trade.table_name = 'dim_categoria_comercio' AND trade.id = t.id_categoria_comercio
JOIN load_catalogs AS city ON city.table_name = 'dim_ciudad' AND city.id = id_ciudad
JOIN load_catalogs AS province ON province.table_name = 'dim_departamento' AND province.id::VARCHAR = city.detail
