-- uses: report_rows
WITH merchants AS (
    SELECT nombre_comercio AS merchant, (row_number() OVER (ORDER BY count(*) DESC, nombre_comercio))::INT AS rank,
        count(*) AS fraud_count, sum(monto_transaccion) AS fraud_amount
    FROM report_rows WHERE kpi_flag = 1 GROUP BY nombre_comercio
    QUALIFY rank <= 5
)
SELECT *, fraud_amount::DOUBLE / fraud_count AS avg_ticket, avg(fraud_count) OVER () AS top_avg_count FROM merchants
