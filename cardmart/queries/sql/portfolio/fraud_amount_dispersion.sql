-- uses: purchases
SELECT count(*) AS fraud_count, avg(amount) AS avg_amount, stddev_samp(amount) AS stddev_amount
FROM purchases WHERE is_fraud
