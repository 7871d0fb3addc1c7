-- uses: purchases, add_match_keys
WITH filled AS (
    SELECT cliente_key, fecha_nacimiento, tx_date, id_registro,
        last_value(ingresos_mensuales IGNORE NULLS) OVER history AS income,
        last_value(score_crediticio IGNORE NULLS) OVER history AS score
    FROM purchases JOIN add_match_keys USING (id_registro)
    WINDOW history AS (PARTITION BY cliente_key, fecha_nacimiento ORDER BY tx_date, id_registro)
), changes AS (
    SELECT *, row_number() OVER history = 1 OR income IS DISTINCT FROM lag(income) OVER history
        OR score IS DISTINCT FROM lag(score) OVER history AS is_change
    FROM filled WINDOW history AS (PARTITION BY cliente_key, fecha_nacimiento ORDER BY tx_date, id_registro)
), versioned AS (
    SELECT *, (sum(is_change::INT) OVER history)::INT AS version
    FROM changes WINDOW history AS (PARTITION BY cliente_key, fecha_nacimiento ORDER BY tx_date, id_registro)
)
SELECT cliente_key, fecha_nacimiento, version, income AS ingresos_mensuales, score AS score_crediticio,
    min(tx_date) AS valid_from,
    lead(min(tx_date)) OVER (PARTITION BY cliente_key, fecha_nacimiento ORDER BY version) AS valid_to,
    count(*) AS tx_count
FROM versioned GROUP BY cliente_key, fecha_nacimiento, version, income, score
