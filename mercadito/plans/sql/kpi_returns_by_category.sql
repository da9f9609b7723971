-- Return lines, units and money returned per category, known products only.
SELECT p.categoria, CAST(count(*) AS BIGINT) AS devoluciones,
       CAST(-sum(f.cantidad) AS BIGINT) AS unidades_devueltas,
       CAST(round(sum(f.monto_neto), 2) AS DECIMAL(38,2)) AS monto_devuelto
FROM stg_ventas f JOIN stg_productos p ON f.product_id = p.product_id
WHERE f.cantidad < 0
GROUP BY p.categoria
