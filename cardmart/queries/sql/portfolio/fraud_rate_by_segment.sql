-- uses: purchases, load_catalogs
SELECT coalesce(job.label, 'Desconocido') AS profession, coalesce(marital.label, 'Desconocido') AS marital_status,
    count(*) AS tx_count, count(*) FILTER (is_fraud) AS fraud_count, 100 * fraud_count / tx_count AS fraud_rate_pct
FROM purchases
LEFT JOIN load_catalogs AS job ON job.table_name = 'dim_profesion' AND job.id = id_profesion
LEFT JOIN load_catalogs AS marital ON marital.table_name = 'dim_estado_civil' AND marital.id = id_estado_civil
GROUP BY profession, marital_status
