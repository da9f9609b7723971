-- Staged sales whose customer, product or date has no match in its dimension.
SELECT order_id, 'cliente' AS falta, customer_id AS valor FROM stg_ventas f
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_clientes c WHERE c.customer_id = f.customer_id)
UNION ALL
SELECT order_id, 'producto', product_id FROM stg_ventas f
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_productos p WHERE p.product_id = f.product_id)
UNION ALL
SELECT order_id, 'fecha', strftime(fecha, '%Y-%m-%d') FROM stg_ventas f
WHERE NOT EXISTS (SELECT 1 FROM dim_fecha d WHERE d.fecha = f.fecha)
