-- uses: feed_cells
PIVOT feed_cells ON name IN (
    nombre_cliente, genero, fecha_nacimiento, ingresos_mensuales, score_crediticio, estado_civil, profesion,
    numero_tarjeta, tipo_tarjeta, fecha_emision, fecha_vencimiento, limite_credito, tasa_interes, categoria_tarjeta,
    fecha_transaccion, nombre_comercio, categoria_comercio, departamento, ciudad, monto_transaccion, interes_generado,
    descuento_aplicado, impuesto, cuotas, saldo_anterior, saldo_posterior, puntos_generados, cashback, es_fraude,
    estado_transaccion, canal_transaccion
) USING max(tidy) GROUP BY id_registro
