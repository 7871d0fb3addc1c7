-- The accepted transactions with their fact id and the ids of their five members.
-- uses: accepted_transactions
WITH firsts AS (
    SELECT *,
        min(id_registro) OVER (PARTITION BY nombre_cliente, genero, fecha_nacimiento, ingresos_mensuales,
            score_crediticio, id_estado_civil, id_profesion) AS first_customer,
        min(id_registro) OVER (PARTITION BY numero_enmascarado, tipo_tarjeta, fecha_emision, fecha_vencimiento,
            limite_credito, tasa_interes, id_categoria_tarjeta) AS first_card,
        min(id_registro) OVER (PARTITION BY fecha_transaccion) AS first_day,
        min(id_registro) OVER (PARTITION BY comercio_key, id_categoria_comercio) AS first_merchant,
        min(id_registro) OVER (PARTITION BY id_ciudad) AS first_city
    FROM accepted_transactions
)
SELECT row_number() OVER (ORDER BY id_registro) AS id_transaccion,
    dense_rank() OVER (ORDER BY first_customer) AS id_cliente,
    dense_rank() OVER (ORDER BY first_card) AS id_tarjeta,
    dense_rank() OVER (ORDER BY first_day) AS id_tiempo,
    dense_rank() OVER (ORDER BY first_merchant) AS id_comercio,
    dense_rank() OVER (ORDER BY first_city) AS id_ubicacion,
    *
FROM firsts
