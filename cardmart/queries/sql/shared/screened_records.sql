-- Every record in its stored types, with the first reason to reject it.
-- uses: normalize_names, canonicalize_categories, normalize_dates, normalize_amounts, normalize_flags
-- uses: add_match_keys, mask_card_numbers, derive_measures, resolve_catalog_keys
WITH typed AS (
    SELECT id_registro, fecha_lote, nombre_cliente, genero, fecha_nacimiento,
        TRY_CAST(round(n.ingresos_mensuales, 2) AS DECIMAL(14,2)) AS ingresos_mensuales,
        m.score_crediticio, estado_civil, profesion, card_digits AS numero_enmascarado, tipo_tarjeta,
        fecha_emision, fecha_vencimiento,
        TRY_CAST(round(n.limite_credito, 2) AS DECIMAL(14,2)) AS limite_credito,
        TRY_CAST(round(n.tasa_interes, 4) AS DECIMAL(8,4)) AS tasa_interes,
        categoria_tarjeta, fecha_transaccion, nombre_comercio, comercio_key, categoria_comercio, departamento, ciudad,
        TRY_CAST(round(n.monto_transaccion, 2) AS DECIMAL(14,2)) AS monto_transaccion,
        TRY_CAST(round(m.interes_generado, 2) AS DECIMAL(14,2)) AS interes_generado,
        TRY_CAST(round(m.descuento_aplicado, 2) AS DECIMAL(14,2)) AS descuento_aplicado,
        TRY_CAST(round(m.impuesto, 2) AS DECIMAL(14,2)) AS impuesto,
        TRY_CAST(round(m.monto_total, 2) AS DECIMAL(14,2)) AS monto_total,
        m.cuotas,
        TRY_CAST(round(m.saldo_anterior, 2) AS DECIMAL(14,2)) AS saldo_anterior,
        TRY_CAST(round(m.saldo_posterior, 2) AS DECIMAL(14,2)) AS saldo_posterior,
        TRY_CAST(round(m.pago_minimo, 2) AS DECIMAL(14,2)) AS pago_minimo,
        m.puntos_generados,
        TRY_CAST(round(m.cashback, 2) AS DECIMAL(14,2)) AS cashback,
        es_fraude, estado_transaccion, canal_transaccion,
        id_estado_civil, id_profesion, id_categoria_tarjeta, id_categoria_comercio, id_trimestre, id_ciudad
    FROM (SELECT id_registro, fecha_lote FROM transacciones)
    JOIN normalize_names USING (id_registro)
    JOIN canonicalize_categories USING (id_registro)
    JOIN normalize_dates USING (id_registro)
    JOIN normalize_amounts AS n USING (id_registro)
    JOIN normalize_flags USING (id_registro)
    JOIN add_match_keys USING (id_registro)
    JOIN mask_card_numbers USING (id_registro)
    JOIN derive_measures AS m USING (id_registro)
    JOIN resolve_catalog_keys USING (id_registro)
)
SELECT *, CASE
    WHEN nombre_cliente IS NULL OR numero_enmascarado IS NULL OR fecha_transaccion IS NULL OR nombre_comercio IS NULL
        OR categoria_comercio IS NULL OR departamento IS NULL OR ciudad IS NULL OR monto_transaccion IS NULL
        THEN 'Faltan campos esenciales luego de la limpieza'
    WHEN id_categoria_comercio IS NULL THEN 'No se pudo homologar la llave requerida: id_categoria_comercio'
    WHEN id_trimestre IS NULL THEN 'No se pudo homologar la llave requerida: id_trimestre'
    WHEN id_ciudad IS NULL THEN 'No se pudo homologar la llave requerida: id_ciudad'
END AS motivo_rechazo
FROM typed
