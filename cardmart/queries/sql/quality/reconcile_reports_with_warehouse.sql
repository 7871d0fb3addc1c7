-- uses: report_rows, purchases
SELECT coalesce(r.month, 'Desconocido') AS month,
    count(*) AS report_tx_count,
    count(card) AS warehouse_tx_count,
    count(*) FILTER (report_flag = 1) AS report_fraud_count,
    count(*) FILTER (is_fraud) AS warehouse_fraud_count,
    coalesce(sum(r.monto_transaccion) FILTER (report_flag = 1), 0) AS report_fraud_amount,
    coalesce(sum(amount) FILTER (is_fraud), 0) AS warehouse_fraud_amount,
    count(*) FILTER (is_fraud <> (report_flag = 1)) AS flag_mismatches,
    count(*) FILTER (abs(r.monto_transaccion - amount) >= 0.01) AS amount_mismatches
FROM report_rows AS r LEFT JOIN purchases USING (id_registro)
GROUP BY r.month
