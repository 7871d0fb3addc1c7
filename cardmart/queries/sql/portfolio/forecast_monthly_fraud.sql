-- uses: purchases
WITH frauds AS (
    SELECT id_ciudad, amount, datediff('month', min(tx_date) OVER (), tx_date) AS position FROM purchases WHERE is_fraud
), grid AS (
    SELECT id_ciudad, unnest(range((SELECT max(position) + 1 FROM frauds))) AS position
    FROM (SELECT DISTINCT id_ciudad FROM frauds)
), series AS (
    SELECT id_ciudad, position, coalesce(sum(amount), 0) AS amount
    FROM grid LEFT JOIN frauds USING (id_ciudad, position) GROUP BY ALL
)
SELECT id_ciudad, count(*)::INT AS month_count,
    CASE WHEN month_count > 1 THEN regr_slope(amount, position) END AS slope,
    CASE WHEN month_count > 1 THEN regr_intercept(amount, position) END AS intercept,
    (SELECT strftime(max(tx_date) + INTERVAL 1 MONTH, '%Y-%m') FROM purchases WHERE is_fraud) AS forecast_month,
    intercept + slope * month_count AS forecast_amount
FROM series GROUP BY id_ciudad
