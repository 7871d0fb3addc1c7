-- uses: purchases
WITH RECURSIVE pairs AS (
    SELECT DISTINCT card, comercio_key, id_categoria_comercio, id_categoria_comercio || ':' || comercio_key AS merchant
    FROM purchases
), bases AS (
    SELECT card AS node, 1 / count(*) OVER () AS base FROM purchases WHERE is_fraud GROUP BY card
), edges AS (
    SELECT node, target, count(*) OVER (PARTITION BY node) AS degree
    FROM (SELECT card AS node, merchant AS target FROM pairs UNION ALL SELECT merchant, card FROM pairs)
), scores(step, node, score) AS (
    SELECT DISTINCT 0, node, coalesce(base, 0) FROM edges LEFT JOIN bases USING (node)
    UNION ALL
    SELECT step + 1, target, 0.15 * coalesce(base, 0) + 0.85 * sum(score / degree)
    FROM scores JOIN edges USING (node) LEFT JOIN bases ON bases.node = target
    WHERE step < 10 GROUP BY step, target, base
)
SELECT comercio_key, id_categoria_comercio, count(*) AS card_count, score AS risk_score
FROM pairs JOIN scores ON node = merchant AND step = 10 GROUP BY ALL
