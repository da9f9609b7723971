-- Products of the dimension with no sale.
SELECT p.product_id, p.nombre, p.categoria, p.costo_unitario FROM stg_productos p
WHERE NOT EXISTS (SELECT 1 FROM stg_ventas f WHERE f.product_id = p.product_id)
