-- Monthly net sales with the running total within the year.
WITH m AS (
    SELECT d.anio, d.mes, CAST(round(sum(f.monto_neto), 2) AS DECIMAL(38,2)) AS ventas_netas
    FROM stg_ventas f JOIN dim_fecha d ON f.fecha = d.fecha
    GROUP BY d.anio, d.mes
)
SELECT anio, mes, ventas_netas,
       CAST(sum(ventas_netas) OVER (PARTITION BY anio ORDER BY mes ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS acumulado_anio
FROM m
ORDER BY anio, mes
