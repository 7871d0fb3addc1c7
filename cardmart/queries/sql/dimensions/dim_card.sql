-- uses: keyed_transactions
SELECT DISTINCT id_tarjeta, numero_enmascarado, tipo_tarjeta, fecha_emision, fecha_vencimiento, limite_credito,
    tasa_interes, id_categoria_tarjeta
FROM keyed_transactions
