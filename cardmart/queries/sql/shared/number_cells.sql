-- Each numeric or flag cell with its number under the warehouse's rule.
-- uses: feed_cells
WITH kept AS (
    SELECT id_registro, name, tidy, regexp_replace(tidy, '[^0-9,.-]', '', 'g') AS s
    FROM feed_cells
    WHERE name IN ('ingresos_mensuales', 'score_crediticio', 'limite_credito', 'tasa_interes', 'monto_transaccion',
        'interes_generado', 'descuento_aplicado', 'impuesto', 'cuotas', 'saldo_anterior', 'saldo_posterior',
        'puntos_generados', 'cashback', 'es_fraude')
), marked AS (
    SELECT id_registro, name, tidy, CASE
        WHEN contains(s, ',') AND contains(s, '.') THEN
            if(strpos(reverse(s), ',') < strpos(reverse(s), '.'), translate(s, ',.', '.'), replace(s, ',', ''))
        WHEN contains(s, ',') THEN replace(s, ',', if(s.regexp_full_match('[^,]*,[^,]{1,2}'), '.', ''))
        WHEN s LIKE '%.%.%' THEN replace(s, '.', '')
        ELSE s
    END AS s
    FROM kept
)
SELECT id_registro, name, tidy, TRY_CAST(regexp_extract(s, '^-?(\d+\.?\d*|\.\d+)$') AS DECIMAL(24,6)) AS value
FROM marked
