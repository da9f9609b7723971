-- Sales at every level of period, category, channel, segment and city (DuckDB dialect).
WITH amplia AS (
    SELECT v.*, p.categoria, p.costo_unitario, c.segmento, c.ciudad, f.anio, f.mes
    FROM stg_ventas v
    LEFT JOIN stg_clientes c USING (customer_id)
    LEFT JOIN stg_productos p USING (product_id)
    LEFT JOIN dim_fecha f USING (fecha)
)
SELECT
    concat_ws(',', CASE WHEN grouping(anio) = 0 THEN 'periodo' END, CASE WHEN grouping(categoria) = 0 THEN 'categoria' END,
              CASE WHEN grouping(canal) = 0 THEN 'canal' END, CASE WHEN grouping(segmento) = 0 THEN 'segmento' END,
              CASE WHEN grouping(ciudad) = 0 THEN 'ciudad' END) AS dimensiones,
    anio, mes, categoria, canal, segmento, ciudad,
    count(*) AS num_ordenes,
    count(DISTINCT customer_id) AS clientes_activos,
    CAST(sum(monto_neto) AS DECIMAL(38,2)) AS ventas_netas,
    CAST(round(sum(monto_neto - CAST(CAST(cantidad AS DECIMAL(19,0)) * costo_unitario AS DECIMAL(20,4))), 2) AS DECIMAL(38,2)) AS margen
FROM amplia
GROUP BY CUBE ((anio, mes), categoria, canal, segmento, ciudad)
