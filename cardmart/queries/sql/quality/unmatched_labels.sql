-- DuckDB's levenshtein counts bytes, so each pair's characters are first recoded as ASCII.
-- uses: label_cells, catalog_keys
WITH unmatched AS (
    SELECT name, label_key, count(*) AS row_count
    FROM label_cells ANTI JOIN catalog_keys USING (name, label_key)
    WHERE label_key IS NOT NULL
        AND name IN ('estado_civil', 'profesion', 'categoria_tarjeta', 'categoria_comercio', 'departamento', 'ciudad')
    GROUP BY ALL
), distances AS (
    SELECT name, u.label_key, id,
        array_to_string(list_sort(list_distinct(string_split(u.label_key || c.label_key, ''))), '') AS alphabet,
        array_to_string([chr(n::INT) FOR n IN range(1, 128)], '') AS codes,
        levenshtein(translate(u.label_key, alphabet, codes), translate(c.label_key, alphabet, codes))::INT AS distance
    FROM unmatched AS u JOIN catalog_keys AS c USING (name)
)
SELECT name AS column_name, label_key, row_count, id AS suggested_id, distance
FROM unmatched LEFT JOIN (FROM distances WHERE distance <= 2) USING (name, label_key)
QUALIFY row_number() OVER (PARTITION BY name, label_key ORDER BY distance, id DESC) = 1
