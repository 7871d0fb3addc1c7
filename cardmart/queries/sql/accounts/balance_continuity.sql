-- uses: purchases
SELECT id_registro, card, lag(id_registro) OVER history AS previous_id,
    (tx_date - lag(tx_date) OVER history)::INT AS days_between,
    lag(saldo_posterior) OVER history AS previous_closing, saldo_anterior AS opening_balance,
    saldo_anterior - previous_closing AS gap
FROM purchases WINDOW history AS (PARTITION BY card ORDER BY tx_date, id_registro)
QUALIFY gap <> 0
