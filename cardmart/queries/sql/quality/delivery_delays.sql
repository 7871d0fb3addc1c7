-- uses: normalize_dates
SELECT strftime(day, '%Y-%m') AS month, count(*) AS record_count,
    quantile_cont(fecha_lote - day, 0.5) AS median_days, quantile_cont(fecha_lote - day, 0.99) AS p99_days,
    max(fecha_lote - day)::INT AS max_days, count(*) FILTER (fecha_lote > last_day(day)) AS after_month_end
FROM (SELECT id_registro, fecha_transaccion AS day FROM normalize_dates WHERE day IS NOT NULL)
JOIN transacciones USING (id_registro)
GROUP BY month
