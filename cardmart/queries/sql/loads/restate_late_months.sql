-- uses: purchases
SELECT month,
    count(*) FILTER (fecha_lote < DATE '2025-07-01') AS previous_tx_count,
    count(*) AS tx_count,
    count(*) FILTER (is_fraud) AS fraud_count,
    coalesce(sum(amount) FILTER (is_fraud), 0) AS fraud_amount,
    previous_tx_count > 0 AND tx_count > previous_tx_count AS restated
FROM purchases GROUP BY month
