-- uses: screened_records
WITH counts AS (
    SELECT fecha_lote, count(*) AS records, count(motivo_rechazo) AS rejects,
        count(*) FILTER (motivo_rechazo LIKE 'Faltan%') AS incomplete
    FROM screened_records GROUP BY fecha_lote
)
SELECT fecha_lote,
    records AS registros_entrada,
    records - incomplete AS registros_validos_post_limpieza,
    incomplete AS registros_rechazados_limpieza,
    records - rejects AS registros_validos_post_lookups,
    rejects - incomplete AS registros_rechazados_lookup,
    rejects AS registros_rechazados_total,
    records - rejects AS registros_finales_para_carga
FROM counts
