-- uses: screened_records, label_cells
WITH rejects AS (
    SELECT screened_records.*, label_key
    FROM screened_records JOIN label_cells USING (id_registro)
    WHERE name = 'categoria_comercio' AND motivo_rechazo IS NOT NULL
), adopted AS (
    SELECT label_key,
        (SELECT coalesce(max(id_categoria_comercio), 0) FROM dim_categoria_comercio)
            + row_number() OVER (ORDER BY label_key) AS new_id
    FROM rejects WHERE motivo_rechazo LIKE '%id_categoria_comercio' AND label_key IS NOT NULL
    GROUP BY label_key HAVING count(*) >= 3
), matchable AS (
    -- A key that reads as missing or untidy once it is a label, such as the empty one, matches nothing.
    FROM adopted WHERE NOT label_key.regexp_full_match('|-?nan|null|none|n/a|na| .*|.* |.*  .*')
)
SELECT id_registro, motivo_rechazo AS first_reason, CASE
    WHEN motivo_rechazo NOT LIKE '%id_categoria_comercio' OR new_id IS NULL THEN motivo_rechazo
    WHEN id_trimestre IS NULL THEN 'No se pudo homologar la llave requerida: id_trimestre'
    WHEN id_ciudad IS NULL THEN 'No se pudo homologar la llave requerida: id_ciudad'
END AS final_reason, coalesce(new_id, id_categoria_comercio) AS id_categoria_comercio
FROM rejects LEFT JOIN matchable USING (label_key)
