-- uses: feed_cells
SELECT id_registro,
    nullif(regexp_replace(tidy, '[^0-9]', '', 'g'), '') AS card_digits,
    CASE WHEN length(card_digits) >= 4 THEN '****-****-****-' || right(card_digits, 4) END AS card_masked
FROM feed_cells WHERE name = 'numero_tarjeta'
