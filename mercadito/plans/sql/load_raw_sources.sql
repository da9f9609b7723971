-- Rows landed per raw table.
SELECT 'productos' AS tabla, CAST(count(*) AS BIGINT) AS filas FROM productos
UNION ALL SELECT 'clientes', count(*) FROM clientes
UNION ALL SELECT 'ventas', count(*) FROM ventas
