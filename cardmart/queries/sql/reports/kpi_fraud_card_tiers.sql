-- uses: report_rows
WITH tiers AS (
    SELECT categoria_tarjeta AS tier, sum(monto_transaccion) AS fraud_amount, count(*) AS fraud_count
    FROM report_rows WHERE kpi_flag = 1 GROUP BY tier
)
SELECT *, 100 * fraud_amount::DOUBLE / nullif(sum(fraud_amount) OVER (), 0) AS share_pct,
    fraud_amount::DOUBLE / fraud_count AS avg_ticket
FROM tiers
