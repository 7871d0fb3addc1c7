-- uses: purchases
SELECT card, count(*) AS tx_count, sum(amount) AS amount_sum, count(*) FILTER (is_fraud) AS fraud_count,
    min(tx_date) AS first_date, max(tx_date) AS last_date, max(tx_date) FILTER (is_fraud) AS last_fraud_date,
    last(saldo_posterior ORDER BY tx_date, id_registro) AS current_balance,
    last(pago_minimo ORDER BY tx_date, id_registro) AS minimum_payment
FROM purchases GROUP BY card
