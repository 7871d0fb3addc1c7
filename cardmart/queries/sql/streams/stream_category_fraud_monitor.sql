-- uses: purchases
SELECT date_trunc('week', tx_date)::DATE AS week_start, id_categoria_comercio,
    coalesce(canal_transaccion, 'Desconocido') AS channel, count(*) AS tx_count,
    count(*) FILTER (is_fraud) AS fraud_count, coalesce(sum(amount) FILTER (is_fraud), 0) AS fraud_amount,
    fraud_count >= 3 AND 10 * fraud_count >= tx_count AS alert
FROM purchases GROUP BY week_start, id_categoria_comercio, channel
