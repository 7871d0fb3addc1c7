-- uses: warehouse_view
WITH purchases AS (
    SELECT *, monto_transaccion AS amount, es_fraude = 1 AS is_fraud,
        date_trunc('quarter', fecha_transaccion) AS quarter, date_trunc('month', fecha_transaccion) AS month
    FROM warehouse_view
)
SELECT (SELECT count(*) FROM purchases) AS tx_count, count(*) AS fraud_count,
    100 * count(*) / (SELECT nullif(count(*), 0) FROM purchases) AS fraud_rate_pct,
    coalesce(sum(amount), 0)::DECIMAL(38,6) AS fraud_amount,
    least(count(DISTINCT ciudad), 10) AS city_rows,
    count(DISTINCT quarter) AS quarter_rows,
    count(DISTINCT coalesce(categoria_tarjeta, 'Desconocido')) AS tier_rows,
    least(count(DISTINCT nombre_comercio), 5) AS merchant_rows,
    count(DISTINCT month) AS month_rows
FROM purchases WHERE is_fraud
