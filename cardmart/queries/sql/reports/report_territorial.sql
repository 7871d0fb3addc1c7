-- uses: report_rows
WITH counts AS (
    SELECT 'department' AS section, departamento AS label, count(*) AS tx_count FROM report_rows GROUP BY departamento
    UNION ALL (SELECT 'city', ciudad, count(*) FROM report_rows GROUP BY ciudad ORDER BY count(*) DESC, ciudad LIMIT 5)
)
SELECT section, label, (row_number() OVER (PARTITION BY section ORDER BY tx_count DESC, label))::INT AS rank, tx_count,
    CASE WHEN section = 'city' THEN 100 * tx_count / sum(tx_count) OVER (PARTITION BY section) END AS share_pct
FROM counts
