-- uses: report_rows
WITH quarters AS (
    SELECT quarter, count(*) FILTER (kpi_flag = 1) AS fraud_count, count(*) FILTER (kpi_flag = 0) AS legit_count,
        sum(monto_transaccion) FILTER (kpi_flag = 1) AS fraud_amount
    FROM report_rows WHERE quarter IS NOT NULL GROUP BY quarter HAVING fraud_count > 0
)
SELECT *, row_number() OVER (ORDER BY fraud_count DESC, quarter) = 1 AS is_peak_count,
    rank() OVER (ORDER BY fraud_amount DESC) = 1 AS is_peak_amount
FROM quarters
