-- uses: purchases
SELECT quarter, count(*) AS fraud_count,
    100 * (count(*) - lag(count(*)) OVER earlier) / lag(count(*)) OVER earlier AS change_pct
FROM purchases WHERE is_fraud GROUP BY quarter
WINDOW earlier AS (ORDER BY quarter)
