-- uses: report_rows
SELECT 'profession' AS section, profesion AS label, count(*) AS tx_count, NULL::DOUBLE AS avg_income
FROM report_rows GROUP BY profesion
UNION ALL SELECT 'gender', genero, count(*), avg(ingresos_mensuales) FROM report_rows GROUP BY genero
