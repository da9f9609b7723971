-- Orders, net value and first and last purchase per customer id of the fact.
SELECT customer_id, CAST(count(*) AS BIGINT) AS num_ordenes,
       CAST(round(sum(monto_neto), 2) AS DECIMAL(38,2)) AS ventas_netas,
       min(fecha) AS primera_compra, max(fecha) AS ultima_compra
FROM stg_ventas
GROUP BY customer_id
