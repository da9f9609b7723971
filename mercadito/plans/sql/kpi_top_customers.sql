-- The ten known customers with the highest net sales, ties by customer_id.
SELECT c.customer_id, c.nombre, c.ciudad, c.segmento,
       CAST(round(sum(f.monto_neto), 2) AS DECIMAL(38,2)) AS valor_total
FROM stg_ventas f JOIN stg_clientes c ON f.customer_id = c.customer_id
GROUP BY c.customer_id, c.nombre, c.ciudad, c.segmento
ORDER BY valor_total DESC NULLS LAST, c.customer_id
LIMIT 10
