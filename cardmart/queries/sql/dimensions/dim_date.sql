-- uses: keyed_transactions
SELECT DISTINCT id_tiempo, fecha_transaccion AS fecha,
    day(fecha)::INT AS dia, month(fecha)::INT AS mes, year(fecha)::INT AS anio, id_trimestre
FROM keyed_transactions
