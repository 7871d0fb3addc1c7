-- uses: accepted_transactions
WITH applied AS (
    SELECT *, fecha_lote >= DATE '2025-07-01' AS is_later, row_number() OVER (ORDER BY is_later, id_registro) AS step
    FROM accepted_transactions
), latest AS (
    SELECT *, min(step) OVER card AS first_step, bool_and(is_later) OVER card AS only_later
    FROM applied WINDOW card AS (PARTITION BY numero_enmascarado)
    QUALIFY step = max(step) OVER card
)
SELECT row_number() OVER (ORDER BY first_step) AS id_tarjeta, numero_enmascarado, tipo_tarjeta, fecha_emision,
    fecha_vencimiento, limite_credito, tasa_interes, id_categoria_tarjeta,
    CASE WHEN only_later THEN 'inserted' WHEN is_later THEN 'overwritten' ELSE 'kept' END AS action
FROM latest
