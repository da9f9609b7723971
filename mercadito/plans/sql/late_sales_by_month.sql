-- Per sale month: kept lines, lines loaded more than 7 days after the sale, and their share.
WITH g AS (
    SELECT CAST(year(fecha) AS BIGINT) AS anio, CAST(month(fecha) AS BIGINT) AS mes, count(*) AS filas,
           count(*) FILTER (WHERE CAST(cargado_en AS DATE) > fecha + INTERVAL 7 DAY) AS tardias
    FROM typed_ventas GROUP BY 1, 2
)
SELECT anio, mes, CAST(filas AS BIGINT) AS filas, CAST(tardias AS BIGINT) AS tardias,
       CAST(((2 * tardias * 1000 + filas) // (2 * filas)) / 10.0 AS DOUBLE) AS pct_tardias
FROM g
