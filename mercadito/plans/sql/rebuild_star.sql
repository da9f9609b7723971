-- Row counts of every table the full rebuild makes.
SELECT 'raw' AS capa, 'productos' AS tabla, CAST(count(*) AS BIGINT) AS filas FROM productos
UNION ALL SELECT 'raw', 'clientes', count(*) FROM clientes
UNION ALL SELECT 'raw', 'ventas', count(*) FROM ventas
UNION ALL SELECT 'staging', 'stg_productos', count(*) FROM stg_productos
UNION ALL SELECT 'staging', 'stg_clientes', count(*) FROM stg_clientes
UNION ALL SELECT 'staging', 'stg_ventas', count(*) FROM stg_ventas
UNION ALL SELECT 'analytics', 'dim_cliente', count(*) FROM stg_clientes
UNION ALL SELECT 'analytics', 'dim_producto', count(*) FROM stg_productos
UNION ALL SELECT 'analytics', 'dim_fecha', count(*) FROM dim_fecha
UNION ALL SELECT 'analytics', 'fact_ventas', count(*) FROM stg_ventas
