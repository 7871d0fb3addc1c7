-- Each row of the six tables after three loads: its id, its null cells, and whether load 1 or 3 uses it.
-- uses: accepted_transactions
WITH loaded AS (
    SELECT *, 1 + (fecha_lote >= DATE '2025-01-01')::INT + (fecha_lote >= DATE '2025-07-01')::INT AS load_number,
        row_number() OVER (ORDER BY load_number, id_registro) AS place
    FROM accepted_transactions
), uses AS (
    SELECT place, load_number, unnest(['dim_cliente', 'dim_tarjeta', 'dim_tiempo', 'dim_comercio', 'dim_ubicacion',
        'fact_transaccion_tarjeta']) AS table_name, unnest([
        [nombre_cliente, genero, fecha_nacimiento::TEXT, ingresos_mensuales::TEXT, score_crediticio::TEXT,
            id_estado_civil::TEXT, id_profesion::TEXT],
        [numero_enmascarado, tipo_tarjeta, fecha_emision::TEXT, fecha_vencimiento::TEXT, limite_credito::TEXT,
            tasa_interes::TEXT, id_categoria_tarjeta::TEXT],
        [fecha_transaccion::TEXT], [comercio_key, id_categoria_comercio::TEXT], [id_ciudad::TEXT],
        [place::TEXT, estado_transaccion, canal_transaccion] || [interes_generado, descuento_aplicado, impuesto,
            monto_total, cuotas, saldo_anterior, saldo_posterior, pago_minimo, puntos_generados, cashback,
            es_fraude]::TEXT[]]) AS cells
    FROM loaded
)
SELECT table_name, row_number() OVER (PARTITION BY table_name ORDER BY min(place)) AS id,
    len(cells) - list_count(cells) AS null_cells, bool_or(load_number <> 2) AS stays
FROM uses GROUP BY table_name, cells
