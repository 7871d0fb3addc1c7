-- uses: purchases
WITH checked AS (
    SELECT id_registro, card, tx_date, amount, es_fraude, tx_date < fecha_emision AS before_issue,
        tx_date > fecha_vencimiento AS after_expiry, saldo_posterior > limite_credito AS over_limit,
        limite_credito AS credit_limit, saldo_posterior AS closing_balance
    FROM purchases WHERE estado_transaccion = 'Aprobada' AND amount > 0
)
SELECT id_registro, name AS breach, card, tx_date, amount, es_fraude, credit_limit, closing_balance
FROM (UNPIVOT checked ON before_issue, after_expiry, over_limit) WHERE value
