-- uses: purchases, load_catalogs
WITH labelled AS (
    SELECT purchases.*, coalesce(label, 'Desconocido') AS tier, coalesce(canal_transaccion, 'Desconocido') AS channel
    FROM purchases LEFT JOIN load_catalogs ON table_name = 'dim_categoria_tarjeta' AND id = id_categoria_tarjeta
)
SELECT quarter, tier, channel, count(*) AS tx_count, sum(amount) AS amount,
    coalesce(sum(interes_generado), 0) AS interest, coalesce(sum(descuento_aplicado), 0) AS discount,
    coalesce(sum(impuesto), 0) AS tax, coalesce(sum(cashback), 0) AS cashback,
    coalesce(sum(monto_total), 0) AS total_amount
FROM labelled GROUP BY CUBE (quarter, tier, channel) HAVING count(*) > 0
