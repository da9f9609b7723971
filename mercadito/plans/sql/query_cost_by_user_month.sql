-- Jobs, bytes billed and exact on-demand cost per account and UTC month, at 6.25 USD per TiB.
WITH g AS (
    SELECT usuario, CAST(year(creado_en) AS BIGINT) AS anio, CAST(month(creado_en) AS BIGINT) AS mes,
           count(*) AS consultas, coalesce(sum(bytes_procesados), 0) AS b
    FROM registro_consultas GROUP BY 1, 2, 3
)
SELECT usuario, anio, mes, CAST(consultas AS BIGINT) AS consultas, CAST(b AS BIGINT) AS bytes_facturados,
       CAST(((2 * CAST(b AS HUGEINT) * 625 * 1000000 + 109951162777600) // (2 * 109951162777600)) / 1000000.0 AS DOUBLE) AS costo_usd
FROM g
