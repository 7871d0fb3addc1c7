-- uses: purchases
WITH gaps AS (
    SELECT *, coalesce(tx_date - lag(tx_date) OVER (PARTITION BY card ORDER BY tx_date) > 7, true) AS opens_case
    FROM purchases WHERE is_fraud
), cases AS (
    SELECT *, (sum(opens_case::INT) OVER (PARTITION BY card ORDER BY tx_date))::INT AS episode FROM gaps
)
SELECT card, episode, min(tx_date) AS start_date, max(tx_date) AS end_date, count(*) AS fraud_count,
    count(DISTINCT (comercio_key, id_categoria_comercio)) AS merchant_count, sum(amount) AS fraud_amount
FROM cases GROUP BY card, episode
