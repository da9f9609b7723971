-- The staged table as a query.
SELECT * FROM stg_clientes
