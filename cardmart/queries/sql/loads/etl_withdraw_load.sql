-- uses: thrice_loaded_rows
SELECT table_name, count(*) FILTER (NOT stays) AS removed_rows, count(*) FILTER (stays) AS row_count,
    sum(if(stays, id, 0))::DECIMAL(38,0) AS id_sum
FROM thrice_loaded_rows GROUP BY table_name
