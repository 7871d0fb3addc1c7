-- uses: report_rows
SELECT 'summary' AS section, 'Total' AS label, coalesce(sum(monto_transaccion), 0) AS total_amount,
    total_amount::DOUBLE * 0.02 AS total_commission, coalesce(sum(impuesto), 0) AS total_tax
FROM report_rows
UNION ALL
SELECT 'tier', categoria_tarjeta, sum(monto_transaccion), NULL, NULL FROM report_rows GROUP BY categoria_tarjeta
