-- uses: report_rows
SELECT ciudad AS city, (row_number() OVER (ORDER BY sum(monto_transaccion) DESC, ciudad))::INT AS rank,
    sum(monto_transaccion) AS fraud_amount, count(*) AS fraud_count
FROM report_rows WHERE kpi_flag = 1 GROUP BY ciudad
QUALIFY rank <= 10
