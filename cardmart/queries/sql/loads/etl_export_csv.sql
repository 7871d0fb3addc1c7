-- uses: derived_table_sizes, quarantine_rejects, quality_metrics
SELECT 'export' AS kind,
    array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(table_name, '_')], '_') AS item, row_count
FROM derived_table_sizes
UNION ALL SELECT 'export', 'Registros_Rechazados', count(*) FROM quarantine_rejects
UNION ALL SELECT 'metric', name, value
FROM (UNPIVOT (SELECT sum(COLUMNS('^registros'))::BIGINT FROM quality_metrics) ON COLUMNS(*))
