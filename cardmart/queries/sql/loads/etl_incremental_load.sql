-- uses: accepted_transactions
WITH loaded AS (
    SELECT *, if(fecha_lote < DATE '2025-07-01', 1, 2) AS load_number,
        row_number() OVER (ORDER BY load_number, id_registro) AS id_transaccion
    FROM accepted_transactions
), firsts AS (
    SELECT *,
        min(id_transaccion) OVER (PARTITION BY nombre_cliente, genero, fecha_nacimiento, ingresos_mensuales,
            score_crediticio, id_estado_civil, id_profesion) AS first_customer,
        min(id_transaccion) OVER (PARTITION BY numero_enmascarado, tipo_tarjeta, fecha_emision, fecha_vencimiento,
            limite_credito, tasa_interes, id_categoria_tarjeta) AS first_card,
        min(id_transaccion) OVER (PARTITION BY fecha_transaccion) AS first_day,
        min(id_transaccion) OVER (PARTITION BY comercio_key, id_categoria_comercio) AS first_merchant,
        min(id_transaccion) OVER (PARTITION BY id_ciudad) AS first_city
    FROM loaded
)
SELECT id_transaccion,
    dense_rank() OVER (ORDER BY first_customer) AS id_cliente,
    dense_rank() OVER (ORDER BY first_card) AS id_tarjeta,
    dense_rank() OVER (ORDER BY first_day) AS id_tiempo,
    dense_rank() OVER (ORDER BY first_merchant) AS id_comercio,
    dense_rank() OVER (ORDER BY first_city) AS id_ubicacion,
    monto_transaccion, interes_generado, descuento_aplicado, impuesto, monto_total, cuotas, saldo_anterior,
    saldo_posterior, pago_minimo, puntos_generados, cashback, es_fraude, estado_transaccion, canal_transaccion,
    load_number
FROM firsts
