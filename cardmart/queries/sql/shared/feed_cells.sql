-- One row per cell of the feed, with its readings.
-- uses: spellings
SELECT id_registro, name, text, is_marker, trimmed, tidy, key
FROM transacciones UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(* EXCLUDE (id_registro, fecha_lote))))
LEFT JOIN spellings USING (text)
