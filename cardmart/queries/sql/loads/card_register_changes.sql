-- uses: accepted_transactions, upsert_dimension
WITH earlier AS (
    SELECT * FROM accepted_transactions WHERE fecha_lote < DATE '2025-07-01'
    QUALIFY id_registro = max(id_registro) OVER (PARTITION BY numero_enmascarado)
), compared AS (
    SELECT n.id_tarjeta, numero_enmascarado AS digits,
        unnest(['tipo_tarjeta', 'fecha_emision', 'fecha_vencimiento',
            'limite_credito', 'tasa_interes', 'id_categoria_tarjeta']) AS attribute,
        unnest([o.tipo_tarjeta, o.fecha_emision::VARCHAR, o.fecha_vencimiento::VARCHAR,
            o.limite_credito::VARCHAR, o.tasa_interes::VARCHAR, o.id_categoria_tarjeta::VARCHAR]) AS old_value,
        unnest([n.tipo_tarjeta, n.fecha_emision::VARCHAR, n.fecha_vencimiento::VARCHAR,
            n.limite_credito::VARCHAR, n.tasa_interes::VARCHAR, n.id_categoria_tarjeta::VARCHAR]) AS new_value
    FROM earlier AS o JOIN upsert_dimension AS n USING (numero_enmascarado)
)
SELECT id_tarjeta, if(length(digits) >= 4, '****-****-****-' || right(digits, 4), NULL) AS numero_enmascarado,
    attribute, old_value, new_value
FROM compared WHERE old_value IS DISTINCT FROM new_value
