-- uses: purchases
SELECT card, tx_date, comercio_key, id_categoria_comercio, amount, count(*) AS copies, min(id_registro) AS first_id,
    max(id_registro) AS last_id, count(DISTINCT fecha_lote) AS deliveries, sum(amount) - amount AS excess_amount
FROM purchases GROUP BY card, tx_date, comercio_key, id_categoria_comercio, amount HAVING copies > 1
