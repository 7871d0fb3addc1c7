-- uses: purchases, warehouse_top_fraud_cities
SELECT id_ciudad, month, city, rank, sum(amount) AS fraud_amount
FROM purchases JOIN warehouse_top_fraud_cities USING (id_ciudad)
WHERE is_fraud AND rank <= 3 GROUP BY ALL
