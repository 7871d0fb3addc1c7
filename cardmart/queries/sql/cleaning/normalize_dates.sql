-- uses: date_cells
PIVOT date_cells ON name IN (fecha_nacimiento, fecha_emision, fecha_vencimiento, fecha_transaccion)
USING max(value) GROUP BY id_registro
