-- Each trimmed or tidied name and label with a capital after every character that has no case.
-- uses: feed_cells
WITH texts AS (
    SELECT DISTINCT unnest([trimmed, tidy]) AS plain FROM feed_cells WHERE lower(text) <> upper(text)
), split AS (
    SELECT plain, regexp_extract_all(plain, '(?s)[\p{Lu}\p{Ll}\p{Lt}]+|.') AS runs FROM texts
)
SELECT plain, array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN runs], '') AS titled FROM split
