-- uses: purchases
WITH quartiles AS (
    SELECT card, list_sort(list(amount)) AS amounts,
        amounts[ceil(count(*) / 4)::BIGINT] AS q1, amounts[ceil(3 * count(*) / 4)::BIGINT] AS q3
    FROM purchases WHERE amount > 0 GROUP BY card HAVING count(*) >= 10
)
SELECT id_registro, card, amount, q1, q3, es_fraude
FROM purchases JOIN quartiles USING (card)
WHERE amount > q3 + 3 * (q3 - q1)
