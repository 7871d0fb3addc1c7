-- The catalogs with text labels, with the match key of each label.
-- uses: catalog_rows, spellings
SELECT name, id, key AS label_key, detail
FROM catalog_rows LEFT JOIN spellings ON text = label
WHERE name <> 'trimestre'
