-- uses: expected_measures
WITH compared AS (
    SELECT id_registro,
        unnest(['impuesto', 'saldo_posterior', 'puntos_generados']) AS measure,
        unnest([impuesto, saldo_posterior, puntos_generados]) AS supplied,
        TRY_CAST(unnest([expected_tax, expected_closing, expected_points]) AS DECIMAL(24,6)) AS expected
    FROM expected_measures WHERE monto_transaccion IS NOT NULL
)
SELECT *, (supplied - expected)::DECIMAL(38,6) AS difference FROM compared WHERE abs(supplied - expected) > 0.01
