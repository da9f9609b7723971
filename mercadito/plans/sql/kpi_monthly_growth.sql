-- Month-over-month change in net sales against the preceding calendar month.
WITH m AS (
    SELECT d.anio, d.mes, CAST(round(sum(f.monto_neto), 2) AS DECIMAL(38,2)) AS ventas_netas
    FROM stg_ventas f JOIN dim_fecha d ON f.fecha = d.fecha
    GROUP BY d.anio, d.mes
), j AS (
    SELECT c.anio, c.mes, c.ventas_netas, p.ventas_netas AS ventas_mes_anterior
    FROM m c LEFT JOIN m p
      ON (c.mes > 1 AND p.anio = c.anio AND p.mes = c.mes - 1) OR (c.mes = 1 AND p.anio = c.anio - 1 AND p.mes = 12)
)
SELECT anio, mes, ventas_netas, ventas_mes_anterior,
       CAST(CASE WHEN ventas_mes_anterior IS NULL OR ventas_netas IS NULL OR ventas_mes_anterior = 0 THEN NULL
            ELSE (CASE WHEN (ventas_netas - ventas_mes_anterior < 0) <> (ventas_mes_anterior < 0) THEN -1 ELSE 1 END)
                 * ((2 * abs(CAST((ventas_netas - ventas_mes_anterior) * 100 AS HUGEINT)) * 1000 + abs(CAST(ventas_mes_anterior * 100 AS HUGEINT)))
                    // (2 * abs(CAST(ventas_mes_anterior * 100 AS HUGEINT)))) / 10.0 END AS DECIMAL(38,1)) AS crecimiento_pct
FROM j
ORDER BY anio, mes
