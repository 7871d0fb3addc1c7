-- uses: purchases
WITH days AS (
    SELECT card, tx_date, count(*) AS tx_count, count(DISTINCT id_ciudad) AS city_count, sum(amount) AS amount
    FROM purchases GROUP BY card, tx_date
)
SELECT card, tx_date, tx_count, city_count,
    (sum(tx_count) OVER last_7)::BIGINT AS tx_7d, sum(amount) OVER last_7 AS amount_7d,
    (sum(tx_count) OVER last_30)::BIGINT AS tx_30d, sum(amount) OVER last_30 AS amount_30d,
    (tx_date - lag(tx_date) OVER (PARTITION BY card ORDER BY tx_date))::INT AS days_since_previous
FROM days
WINDOW last_7 AS (PARTITION BY card ORDER BY tx_date RANGE INTERVAL 6 DAYS PRECEDING),
    last_30 AS (PARTITION BY card ORDER BY tx_date RANGE INTERVAL 29 DAYS PRECEDING)
