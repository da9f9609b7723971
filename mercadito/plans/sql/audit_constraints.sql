-- Declared keys of the star and the rows breaking each.
WITH pk_c AS (SELECT customer_id AS k, count(*) AS n FROM stg_clientes GROUP BY 1),
     pk_p AS (SELECT product_id AS k, count(*) AS n FROM stg_productos GROUP BY 1),
     pk_d AS (SELECT fecha AS k, count(*) AS n FROM dim_fecha GROUP BY 1),
     pk_f AS (SELECT order_id AS k, count(*) AS n FROM stg_ventas GROUP BY 1)
SELECT 'dim_cliente' AS tabla, 'pk_dim_cliente' AS nombre_restriccion, 'PRIMARY KEY' AS tipo_restriccion, 'customer_id' AS columna,
       CAST(NULL AS VARCHAR) AS tabla_referida, CAST(coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS BIGINT) AS filas_invalidas FROM pk_c
UNION ALL SELECT 'dim_producto', 'pk_dim_producto', 'PRIMARY KEY', 'product_id', NULL, coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) FROM pk_p
UNION ALL SELECT 'dim_fecha', 'pk_dim_fecha', 'PRIMARY KEY', 'fecha', NULL, coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) FROM pk_d
UNION ALL SELECT 'fact_ventas', 'pk_fact_ventas', 'PRIMARY KEY', 'order_id', NULL, coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) FROM pk_f
UNION ALL SELECT 'fact_ventas', 'fk_fact_ventas_cliente', 'FOREIGN KEY', 'customer_id', 'dim_cliente', count(*) FROM stg_ventas f
    WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_clientes c WHERE c.customer_id = f.customer_id)
UNION ALL SELECT 'fact_ventas', 'fk_fact_ventas_producto', 'FOREIGN KEY', 'product_id', 'dim_producto', count(*) FROM stg_ventas f
    WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_productos p WHERE p.product_id = f.product_id)
UNION ALL SELECT 'fact_ventas', 'fk_fact_ventas_fecha', 'FOREIGN KEY', 'fecha', 'dim_fecha', count(*) FROM stg_ventas f
    WHERE fecha IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_fecha d WHERE d.fecha = f.fecha)
