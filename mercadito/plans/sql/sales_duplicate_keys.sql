-- Order ids carried by two or more kept raw lines: copies, distinct staged versions, distinct files.
SELECT order_id, CAST(count(*) AS BIGINT) AS copias,
       CAST(count(DISTINCT (fecha, customer_id, product_id, cantidad, precio_unitario, descuento, canal)) AS BIGINT) AS versiones,
       CAST(count(DISTINCT archivo) AS BIGINT) AS archivos
FROM typed_ventas
GROUP BY order_id
HAVING count(*) >= 2
