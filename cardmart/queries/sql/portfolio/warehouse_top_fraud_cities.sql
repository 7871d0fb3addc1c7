-- uses: purchases, load_catalogs
SELECT id_ciudad, c.label AS city, p.label AS department,
    (row_number() OVER (ORDER BY sum(amount) DESC, c.label, id_ciudad))::INT AS rank,
    sum(amount) AS fraud_amount, count(*) AS fraud_count
FROM purchases
JOIN load_catalogs AS c ON c.table_name = 'dim_ciudad' AND c.id = id_ciudad
JOIN load_catalogs AS p ON p.table_name = 'dim_departamento' AND p.id::VARCHAR = c.detail
WHERE is_fraud GROUP BY id_ciudad, c.label, p.label
QUALIFY rank <= 10
