-- uses: expected_measures
SELECT id_registro, interest AS interes_generado, discount AS descuento_aplicado, cash_back AS cashback,
    opening AS saldo_anterior,
    TRY_CAST(tax AS DECIMAL(24,6)) AS impuesto,
    TRY_CAST(closing AS DECIMAL(24,6)) AS saldo_posterior,
    TRY_CAST(round_even(net + tax - cash_back, 2) AS DECIMAL(24,6)) AS monto_total,
    TRY_CAST(greatest(30000, round_even(closing * 0.04, 2)) AS DECIMAL(24,6)) AS pago_minimo,
    TRY_CAST(round_even(coalesce(cuotas, 1), 0) AS INT) AS cuotas,
    TRY_CAST(trunc(coalesce(puntos_generados, expected_points)) AS INT) AS puntos_generados,
    TRY_CAST(trunc(score_crediticio) AS INT) AS score_crediticio
FROM expected_measures
