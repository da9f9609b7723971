-- Sales below cost and the money lost on them per category, known products only.
SELECT p.categoria,
       CAST(count(*) FILTER (WHERE f.monto_neto < CAST(f.cantidad AS DECIMAL(19,0)) * p.costo_unitario) AS BIGINT) AS ventas_bajo_costo,
       CAST(round(coalesce(sum(CAST(f.cantidad AS DECIMAL(19,0)) * p.costo_unitario - f.monto_neto)
                  FILTER (WHERE f.monto_neto < CAST(f.cantidad AS DECIMAL(19,0)) * p.costo_unitario), 0), 2) AS DECIMAL(38,2)) AS perdida
FROM stg_ventas f JOIN stg_productos p ON f.product_id = p.product_id
GROUP BY p.categoria
