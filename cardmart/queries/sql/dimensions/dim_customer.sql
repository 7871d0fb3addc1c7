-- uses: keyed_transactions
SELECT DISTINCT id_cliente, nombre_cliente AS nombre, genero, fecha_nacimiento, ingresos_mensuales, score_crediticio,
    id_estado_civil, id_profesion
FROM keyed_transactions
