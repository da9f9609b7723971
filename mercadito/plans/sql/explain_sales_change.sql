-- Change of net sales against the month before per category, split by cause (DuckDB dialect).
WITH mensual AS (
    SELECT product_id, categoria, CAST(date_trunc('month', fecha) AS DATE) AS m, sum(cantidad) AS u, sum(monto_neto) AS v
    FROM stg_ventas JOIN stg_productos USING (product_id)
    WHERE fecha BETWEEN '2024-01-01' AND '2025-12-31' AND cantidad IS NOT NULL AND monto_neto IS NOT NULL
    GROUP BY ALL
), pares AS (
    SELECT coalesce(a.m, CAST(b.m + INTERVAL 1 MONTH AS DATE)) AS m, coalesce(a.product_id, b.product_id) AS product_id,
           CASE WHEN a.m IS NULL THEN b.categoria ELSE a.categoria END AS categoria,
           coalesce(a.u, 0) AS u, coalesce(a.v, 0) AS v, coalesce(b.u, 0) AS u0, coalesce(b.v, 0) AS v0
    FROM mensual a FULL JOIN mensual b ON a.product_id = b.product_id AND a.m = b.m + INTERVAL 1 MONTH
)
SELECT
    year(m) AS anio, month(m) AS mes, categoria,
    CAST(sum(v) AS DECIMAL(38,2)) AS ventas_netas, CAST(sum(v - v0) AS DECIMAL(38,2)) AS cambio,
    round(sum(CASE WHEN u > 0 AND u0 > 0 THEN CAST(v0 AS DOUBLE) * CAST(u - u0 AS DOUBLE) / CAST(u0 AS DOUBLE) ELSE 0 END), 6) AS volumen,
    round(sum(CASE WHEN u > 0 AND u0 > 0 THEN CAST(v - v0 AS DOUBLE) - CAST(v0 AS DOUBLE) * CAST(u - u0 AS DOUBLE) / CAST(u0 AS DOUBLE) ELSE 0 END), 6) AS precio,
    CAST(sum(CASE WHEN u0 <= 0 THEN v - v0 ELSE 0 END) AS DECIMAL(38,2)) AS entradas,
    CAST(sum(CASE WHEN u0 > 0 AND u <= 0 THEN v - v0 ELSE 0 END) AS DECIMAL(38,2)) AS salidas
FROM pares
WHERE m BETWEEN '2024-02-01' AND '2025-12-31'
GROUP BY ALL
