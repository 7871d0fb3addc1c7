-- uses: screened_records
SELECT * EXCLUDE (motivo_rechazo) FROM screened_records WHERE motivo_rechazo IS NULL
