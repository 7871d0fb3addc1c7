-- uses: purchases
SELECT card, month, count(*) AS tx_count, coalesce(sum(monto_total), 0) AS total_amount,
    coalesce(sum(puntos_generados), 0)::BIGINT AS points,
    first(saldo_anterior ORDER BY tx_date, id_registro) AS opening_balance,
    last(saldo_posterior ORDER BY tx_date, id_registro) AS closing_balance,
    last(pago_minimo ORDER BY tx_date, id_registro) AS minimum_payment,
    last(limite_credito ORDER BY tx_date, id_registro) AS credit_limit,
    CASE WHEN credit_limit > 0 THEN 100 * closing_balance::DOUBLE / credit_limit END AS utilization_pct
FROM purchases GROUP BY card, month
