-- The accepted transactions with the short names that the analyses use.
-- uses: accepted_transactions
SELECT *, numero_enmascarado AS card, fecha_transaccion AS tx_date, monto_transaccion AS amount,
    es_fraude = 1 AS is_fraud,
    strftime(fecha_transaccion, '%Y-%m') AS month,
    year(fecha_transaccion) || 'Q' || quarter(fecha_transaccion) AS quarter
FROM accepted_transactions
