-- uses: report_rows, kpi_fraud_cities, kpi_fraud_quarters, kpi_fraud_card_tiers, kpi_fraud_merchants, kpi_fraud_months
SELECT count(*) AS tx_count,
    count(*) FILTER (kpi_flag = 1) AS fraud_count,
    100 * fraud_count / nullif(tx_count, 0) AS fraud_rate_pct,
    coalesce(sum(monto_transaccion) FILTER (kpi_flag = 1), 0) AS fraud_amount,
    (SELECT count(*) FROM kpi_fraud_cities) AS city_rows,
    (SELECT count(*) FROM kpi_fraud_quarters) AS quarter_rows,
    (SELECT count(*) FROM kpi_fraud_card_tiers) AS tier_rows,
    (SELECT count(*) FROM kpi_fraud_merchants) AS merchant_rows,
    (SELECT count(*) FROM kpi_fraud_months) AS month_rows
FROM report_rows
