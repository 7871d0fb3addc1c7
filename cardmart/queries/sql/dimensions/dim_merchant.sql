-- uses: keyed_transactions
SELECT id_comercio, nombre_comercio, id_categoria_comercio FROM keyed_transactions WHERE id_registro = first_merchant
