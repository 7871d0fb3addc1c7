-- uses: purchases, load_catalogs
WITH placed AS (
    SELECT purchases.*, id_departamento, coalesce(detail, 'Desconocido') AS country
    FROM purchases JOIN dim_ciudad USING (id_ciudad)
    JOIN load_catalogs ON table_name = 'dim_departamento' AND id = id_departamento
)
SELECT CASE
    WHEN id_ciudad IS NOT NULL THEN 'city' WHEN id_departamento IS NOT NULL THEN 'department'
    WHEN country IS NOT NULL THEN 'country' ELSE 'total'
END AS level, country, id_departamento, id_ciudad, count(*) AS tx_count, count(DISTINCT card) AS card_count,
    count(*) FILTER (is_fraud) AS fraud_count, coalesce(sum(amount) FILTER (is_fraud), 0) AS fraud_amount,
    100 * fraud_count / tx_count AS fraud_rate_pct
FROM placed GROUP BY ROLLUP (country, id_departamento, id_ciudad) HAVING count(*) > 0
