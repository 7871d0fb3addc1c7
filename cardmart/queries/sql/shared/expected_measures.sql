-- The parsed numbers with their defaults, and what the formulas give for tax, balance and points.
-- uses: normalize_amounts
SELECT *,
    coalesce(interes_generado, 0) AS interest,
    coalesce(descuento_aplicado, 0) AS discount,
    coalesce(cashback, 0) AS cash_back,
    coalesce(saldo_anterior, 0) AS opening,
    coalesce(monto_transaccion, 0) + interest - discount AS net,
    round_even(net * 0.19, 2)::DECIMAL(26,6) AS expected_tax,
    coalesce(impuesto, expected_tax) AS tax,
    round_even(opening + net + tax - cash_back, 2)::DECIMAL(26,6) AS expected_closing,
    coalesce(saldo_posterior, expected_closing) AS closing,
    floor(coalesce(monto_transaccion, 0) * 0.001)::DECIMAL(26,6) AS expected_points
FROM normalize_amounts
