-- Net sales, cost, per-line margin and margin percentage per product attribute, known products only.
WITH g AS (
    SELECT p.marca,
           sum(f.monto_neto) AS net,
           sum(CAST(f.cantidad AS DECIMAL(19,0)) * p.costo_unitario) AS cost,
           sum(f.monto_neto - CAST(f.cantidad AS DECIMAL(19,0)) * p.costo_unitario) AS margin
    FROM stg_ventas f JOIN stg_productos p ON f.product_id = p.product_id
    GROUP BY p.marca
)
SELECT * EXCLUDE (net, cost, margin),
       CAST(round(net, 2) AS DECIMAL(38,2)) AS ventas_netas,
       CAST(round(cost, 2) AS DECIMAL(38,2)) AS costo_total,
       CAST(round(margin, 2) AS DECIMAL(38,2)) AS margen,
       CAST(CASE WHEN net IS NULL OR margin IS NULL OR net = 0 THEN NULL
            ELSE (CASE WHEN (margin < 0) <> (net < 0) THEN -1 ELSE 1 END)
                 * ((2 * abs(CAST(margin * 10000 AS HUGEINT)) * 10 + abs(CAST(net * 100 AS HUGEINT)))
                    // (2 * abs(CAST(net * 100 AS HUGEINT)))) / 10.0 END AS DECIMAL(38,1)) AS margen_pct
FROM g
ORDER BY margen DESC NULLS LAST
