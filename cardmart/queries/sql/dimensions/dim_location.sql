-- uses: keyed_transactions
SELECT DISTINCT id_ubicacion, id_ciudad FROM keyed_transactions
