-- uses: etl_incremental_load
WITH stages(stage, last_load) AS (
    VALUES ('first_load', 1), ('restarted', 2), ('resubmitted', 2)
), sizes AS (
    SELECT stage,
        count(DISTINCT id_cliente) AS dim_cliente,
        count(DISTINCT id_tarjeta) AS dim_tarjeta,
        count(DISTINCT id_tiempo) AS dim_tiempo,
        count(DISTINCT id_comercio) AS dim_comercio,
        count(DISTINCT id_ubicacion) AS dim_ubicacion,
        count(id_transaccion) AS fact_transaccion_tarjeta
    FROM stages LEFT JOIN etl_incremental_load ON load_number <= last_load
    GROUP BY stage
)
SELECT stage, name AS table_name, value AS row_count, value AS distinct_ids, value AS max_id
FROM (UNPIVOT sizes ON COLUMNS(* EXCLUDE (stage)))
