-- Orders and net sales for every calendar day, zero on days without sales.
SELECT d.fecha,
       CAST(count(f.fecha) AS BIGINT) AS num_ordenes,
       CAST(round(coalesce(sum(f.monto_neto), 0), 2) AS DECIMAL(38,2)) AS ventas_netas
FROM dim_fecha d LEFT JOIN stg_ventas f ON f.fecha = d.fecha
GROUP BY d.fecha
ORDER BY d.fecha
