-- uses: purchases
WITH RECURSIVE links AS (
    SELECT card, amount, id_categoria_comercio || ':' || comercio_key AS merchant
    FROM purchases WINDOW shop AS (PARTITION BY comercio_key, id_categoria_comercio)
    QUALIFY is_fraud AND sum(is_fraud::INT) OVER shop >= greatest(2, count(*) OVER shop / 5)
), neighbours AS (
    SELECT DISTINCT one.card, other.card AS neighbour FROM links AS one JOIN links AS other USING (merchant)
), lowest(card, ring_id) USING KEY (card) AS (
    SELECT DISTINCT card, card FROM links
    UNION ALL
    SELECT n.card, min(changed.ring_id)
    FROM lowest AS changed
    JOIN neighbours AS n ON n.neighbour = changed.card
    JOIN recurring.lowest AS known ON known.card = n.card AND changed.ring_id < known.ring_id
    GROUP BY n.card
), rings AS (
    SELECT ring_id, count(DISTINCT card) AS ring_cards, count(DISTINCT merchant) AS ring_merchants,
        sum(amount) AS ring_amount
    FROM links JOIN lowest USING (card) GROUP BY ring_id
)
SELECT * FROM lowest JOIN rings USING (ring_id)
