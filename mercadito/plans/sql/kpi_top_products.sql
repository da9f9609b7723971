-- The ten known products with the highest net sales, with units sold.
SELECT p.product_id, p.nombre, p.categoria, CAST(sum(f.cantidad) AS BIGINT) AS unidades,
       CAST(round(sum(f.monto_neto), 2) AS DECIMAL(38,2)) AS ventas_netas
FROM stg_ventas f JOIN stg_productos p ON f.product_id = p.product_id
GROUP BY p.product_id, p.nombre, p.categoria
ORDER BY ventas_netas DESC NULLS LAST, p.product_id
LIMIT 10
