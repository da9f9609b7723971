-- Orders and net sales per calendar month and channel.
SELECT d.anio, d.mes, f.canal,
       CAST(count(*) AS BIGINT) AS num_ordenes,
       CAST(round(sum(f.monto_neto), 2) AS DECIMAL(38,2)) AS ventas_netas
FROM stg_ventas f JOIN dim_fecha d ON f.fecha = d.fecha
GROUP BY d.anio, d.mes, f.canal
