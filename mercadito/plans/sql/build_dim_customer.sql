-- The stored table's rows.
SELECT * FROM stg_clientes
