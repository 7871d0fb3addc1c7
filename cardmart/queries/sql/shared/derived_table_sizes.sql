-- The size, id range and number of null cells of the five dimensions and the fact.
-- uses: dim_customer, dim_card, dim_date, dim_merchant, dim_location, etl_full_refresh
WITH stored(table_name, id, cells) AS (
    SELECT 'dim_cliente', #1, [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_customer)
    UNION ALL
    SELECT 'dim_tarjeta', #1, [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_card)
    UNION ALL
    SELECT 'dim_tiempo', #1, [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_date)
    UNION ALL
    SELECT 'dim_comercio', #1, [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_merchant)
    UNION ALL
    SELECT 'dim_ubicacion', #1, [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_location)
    UNION ALL
    SELECT 'fact_transaccion_tarjeta', #1, [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM etl_full_refresh)
)
SELECT table_name, count(*) AS row_count, min(id::BIGINT) AS min_id, max(id::BIGINT) AS max_id,
    sum(len(cells) - list_count(cells))::BIGINT AS null_cells
FROM stored GROUP BY table_name
