-- uses: warehouse_view
SELECT section, coalesce(value, 'Desconocido') AS label, count(*) AS tx_count,
    count(*) FILTER (es_fraude = 1) AS fraud_count,
    coalesce(sum(monto_transaccion) FILTER (es_fraude = 1), 0) AS fraud_amount,
    coalesce(sum(monto_total), 0) AS total_amount,
    coalesce(sum(impuesto), 0) AS total_tax,
    avg(ingresos_mensuales) AS avg_income
FROM warehouse_view UNPIVOT INCLUDE NULLS (value FOR section IN (
    canal_transaccion, categoria_comercio, profesion, genero, departamento, ciudad, categoria_tarjeta, nombre_comercio
))
GROUP BY ALL
