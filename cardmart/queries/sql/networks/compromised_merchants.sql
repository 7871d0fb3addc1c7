-- uses: purchases
WITH dated AS (
    SELECT *, (min(tx_date) FILTER (is_fraud) OVER (PARTITION BY card)) - tx_date BETWEEN 1 AND 30 AS exposes
    FROM purchases
)
SELECT comercio_key, id_categoria_comercio, count(DISTINCT card) FILTER (exposes) AS exposed_cards,
    count(DISTINCT card) AS card_count, 100 * exposed_cards / card_count AS exposed_pct,
    min(tx_date) FILTER (exposes) AS first_exposure, max(tx_date) FILTER (exposes) AS last_exposure
FROM dated WHERE es_fraude = 0 GROUP BY comercio_key, id_categoria_comercio HAVING exposed_cards >= 2
