-- uses: load_catalogs, derived_table_sizes
SELECT table_name, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id FROM load_catalogs GROUP BY table_name
UNION ALL SELECT table_name, row_count, min_id, max_id FROM derived_table_sizes
