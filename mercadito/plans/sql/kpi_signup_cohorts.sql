-- Distinct buyers and net sales per sign-up year and sale year, known customers only.
SELECT CAST(year(c.fecha_registro) AS BIGINT) AS anio_registro, CAST(year(f.fecha) AS BIGINT) AS anio_venta,
       CAST(count(DISTINCT f.customer_id) AS BIGINT) AS clientes_activos,
       CAST(round(sum(f.monto_neto), 2) AS DECIMAL(38,2)) AS ventas_netas
FROM stg_ventas f JOIN stg_clientes c ON f.customer_id = c.customer_id
GROUP BY 1, 2
