-- uses: feed_cells, date_cells, number_cells, mask_card_numbers
WITH unread AS (
    SELECT id_registro, name, true AS unread FROM date_cells WHERE value IS NULL
    UNION ALL SELECT id_registro, name, true FROM number_cells WHERE value IS NULL AND name <> 'es_fraude'
    UNION ALL SELECT id_registro, 'numero_tarjeta', true FROM mask_card_numbers WHERE card_digits IS NULL
), names AS (
    SELECT column_name AS name FROM (DESCRIBE transacciones) WHERE column_type = 'VARCHAR'
)
SELECT name AS column_name,
    count(id_registro) - count(tidy) AS missing_count,
    count(tidy) FILTER (unread) AS unreadable_count,
    count(DISTINCT text) AS distinct_raw,
    count(DISTINCT key) AS distinct_keys,
    coalesce(max(length(text)), 0)::INT AS max_length
FROM names LEFT JOIN feed_cells USING (name) LEFT JOIN unread USING (id_registro, name)
GROUP BY name
