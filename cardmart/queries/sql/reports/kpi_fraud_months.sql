-- uses: report_rows
WITH months AS (
    SELECT month, (row_number() OVER (ORDER BY month) - 1)::INT AS month_index,
        sum(monto_transaccion) AS fraud_amount, count(*) AS fraud_count
    FROM report_rows WHERE kpi_flag = 1 AND month IS NOT NULL GROUP BY month
), line AS (
    SELECT *,
        CASE WHEN count(*) OVER () > 1 THEN regr_slope(fraud_amount, month_index) OVER () END AS slope,
        CASE WHEN count(*) OVER () > 1 THEN regr_intercept(fraud_amount, month_index) OVER () END AS intercept
    FROM months
)
SELECT *, intercept + slope * month_index AS fitted,
    CASE WHEN slope > 0 THEN 'rising' WHEN slope <= 0 THEN 'falling' END AS direction,
    row_number() OVER (ORDER BY fraud_amount DESC, month) = 1 AS is_max,
    row_number() OVER (ORDER BY fraud_amount, month) = 1 AS is_min
FROM line
