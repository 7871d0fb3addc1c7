-- uses: purchases
SELECT CASE
    WHEN age IS NULL OR age < 0 THEN 'Desconocido'
    WHEN age < 1 THEN '<1' WHEN age < 3 THEN '1-3' WHEN age < 5 THEN '3-5' ELSE '5+'
END AS age_band, count(*) AS tx_count, count(*) FILTER (is_fraud) AS fraud_count,
    100 * fraud_count / tx_count AS fraud_rate_pct
FROM (SELECT is_fraud, (tx_date - fecha_emision) / 365 AS age FROM purchases)
GROUP BY age_band
