-- uses: report_rows
WITH frauds AS (
    FROM report_rows WHERE report_flag = 1
), counts(section, label, fraud_count, base_count) AS (
    SELECT 'summary', 'Total', count(*) FILTER (report_flag = 1), count(*) FROM report_rows
    UNION ALL SELECT 'channel', canal_transaccion, count(*), (SELECT count(*) FROM frauds) FROM frauds GROUP BY 2
    UNION ALL SELECT 'category', categoria_comercio, count(*), (SELECT count(*) FROM frauds) FROM frauds GROUP BY 2
)
SELECT *, 100 * fraud_count / nullif(base_count, 0) AS pct FROM counts
