-- Distinct buyers, orders and net sales per customer city, known customers only.
SELECT c.ciudad, CAST(count(DISTINCT f.customer_id) AS BIGINT) AS clientes_activos,
       CAST(count(*) AS BIGINT) AS num_ordenes,
       CAST(round(sum(f.monto_neto), 2) AS DECIMAL(38,2)) AS ventas_netas
FROM stg_ventas f JOIN stg_clientes c ON f.customer_id = c.customer_id
GROUP BY c.ciudad
