-- uses: accepted_transactions, number_cells, derive_measures, catalog_keys, spellings
WITH stored AS (
    SELECT id_registro::BIGINT AS id_registro, name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM accepted_transactions)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (id_registro))))
), numbered AS (
    SELECT id_registro, name FROM number_cells WHERE value IS NOT NULL
    UNION SELECT id_registro, name FROM (UNPIVOT derive_measures ON COLUMNS(* EXCLUDE (id_registro)))
), limits(name, longest) AS (
    VALUES ('nombre_cliente', 150), ('nombre_comercio', 150), ('genero', 20), ('numero_enmascarado', 30),
        ('tipo_tarjeta', 50), ('estado_transaccion', 50), ('canal_transaccion', 50)
), ranged(name) AS (
    SELECT unnest(['ingresos_mensuales', 'score_crediticio', 'limite_credito', 'tasa_interes', 'interes_generado',
        'descuento_aplicado', 'impuesto', 'monto_total', 'cuotas', 'saldo_anterior', 'saldo_posterior', 'pago_minimo',
        'puntos_generados', 'cashback'])
), catalogs(name) AS (
    SELECT unnest(['departamento', 'ciudad', 'estado_civil', 'profesion', 'categoria_tarjeta', 'categoria_comercio'])
), entries AS (
    SELECT name, id, label_key, row_number() OVER (
        PARTITION BY name, label_key, CASE name WHEN 'ciudad' THEN detail WHEN 'departamento' THEN key END
    ) AS occurrence
    FROM catalogs LEFT JOIN catalog_keys USING (name) LEFT JOIN spellings ON text = detail
)
SELECT 'length' AS rule, name AS subject, count(*) FILTER (length(value) > longest) AS violations
FROM limits LEFT JOIN stored USING (name) GROUP BY name
UNION ALL
SELECT 'range', name, count(id_registro) FILTER (value IS NULL)
FROM ranged LEFT JOIN (FROM stored JOIN numbered USING (id_registro, name)) USING (name) GROUP BY name
UNION ALL SELECT 'bit', 'es_fraude', count(*) FROM accepted_transactions WHERE es_fraude NOT IN (0, 1)
UNION ALL SELECT 'not_null', 'dim_' || name, count(id) - count(label_key) FROM entries GROUP BY name
UNION ALL SELECT 'unique', 'dim_' || name, count(label_key) FILTER (occurrence > 1) FROM entries GROUP BY name
UNION ALL
SELECT 'foreign_key', 'dim_ciudad', count(*) FROM dim_ciudad ANTI JOIN dim_departamento USING (id_departamento)
