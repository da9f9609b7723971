-- Customers of the dimension with no sale.
SELECT c.* FROM stg_clientes c
WHERE NOT EXISTS (SELECT 1 FROM stg_ventas f WHERE f.customer_id = c.customer_id)
