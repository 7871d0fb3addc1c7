-- uses: purchases
SELECT id_registro, card, tx_date, amount, es_fraude
FROM purchases AS purchase
WHERE estado_transaccion = 'Aprobada' AND EXISTS (
    FROM purchases AS fraud
    WHERE fraud.is_fraud AND fraud.card = purchase.card AND purchase.tx_date - fraud.tx_date BETWEEN 1 AND 7
)
