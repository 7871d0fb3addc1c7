-- uses: number_cells
PIVOT number_cells ON name IN (
    ingresos_mensuales, score_crediticio, limite_credito, tasa_interes, monto_transaccion, interes_generado,
    descuento_aplicado, impuesto, cuotas, saldo_anterior, saldo_posterior, puntos_generados, cashback
) USING max(value) GROUP BY id_registro
