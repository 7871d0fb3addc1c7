-- uses: keyed_transactions
SELECT id_transaccion, id_cliente, id_tarjeta, id_tiempo, id_comercio, id_ubicacion, monto_transaccion,
    interes_generado, descuento_aplicado, impuesto, monto_total, cuotas, saldo_anterior, saldo_posterior, pago_minimo,
    puntos_generados, cashback, es_fraude, estado_transaccion, canal_transaccion
FROM keyed_transactions
