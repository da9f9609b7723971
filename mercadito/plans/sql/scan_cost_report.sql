-- Bytes billed per labelled query on the partitioned fact (A) and its flat copy (B), costs and saving.
WITH g AS (
    SELECT etiqueta,
           coalesce(sum(bytes_procesados) FILTER (WHERE tabla = 'analytics.fact_ventas'), 0) AS a,
           coalesce(sum(bytes_procesados) FILTER (WHERE tabla = 'analytics.fact_ventas_flat'), 0) AS b
    FROM registro_consultas
    WHERE estado = 'DONE' AND etiqueta IS NOT NULL AND tabla IN ('analytics.fact_ventas', 'analytics.fact_ventas_flat')
    GROUP BY etiqueta
)
SELECT etiqueta, CAST(a AS BIGINT) AS bytes_a, CAST(b AS BIGINT) AS bytes_b,
       CAST(((2 * CAST(a AS HUGEINT) * 625 * 1000000 + 109951162777600) // (2 * 109951162777600)) / 1000000.0 AS DOUBLE) AS costo_a_usd,
       CAST(((2 * CAST(b AS HUGEINT) * 625 * 1000000 + 109951162777600) // (2 * 109951162777600)) / 1000000.0 AS DOUBLE) AS costo_b_usd,
       CAST(CASE WHEN b = 0 THEN NULL
            ELSE (CASE WHEN (b - a) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(b - a AS HUGEINT)) * 1000 + CAST(b AS HUGEINT)) // (2 * CAST(b AS HUGEINT))) / 10.0 END AS DOUBLE) AS ahorro_pct
FROM g
