-- uses: keyed_transactions, add_match_keys
WITH RECURSIVE tokens AS (
    SELECT id_cliente, numero_enmascarado AS token FROM keyed_transactions WHERE length(numero_enmascarado) = 16
    UNION
    SELECT id_cliente, fecha_nacimiento || cliente_key FROM keyed_transactions JOIN add_match_keys USING (id_registro)
), neighbours AS (
    SELECT DISTINCT one.id_cliente, other.id_cliente AS neighbour FROM tokens AS one JOIN tokens AS other USING (token)
), lowest(id_cliente, group_id) USING KEY (id_cliente) AS (
    SELECT DISTINCT id_cliente, id_cliente FROM keyed_transactions
    UNION ALL
    SELECT n.id_cliente, min(changed.group_id)
    FROM lowest AS changed
    JOIN neighbours AS n ON n.neighbour = changed.id_cliente
    JOIN recurring.lowest AS known ON known.id_cliente = n.id_cliente AND changed.group_id < known.group_id
    GROUP BY n.id_cliente
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM lowest
