-- Orders, net sales and exact average ticket per channel over every staged sale.
SELECT f.canal,
       CAST(count(*) AS BIGINT) AS num_ordenes,
       CAST(round(sum(f.monto_neto), 2) AS DECIMAL(38,2)) AS ventas_netas,
       CAST(CASE WHEN count(f.monto_neto) = 0 THEN NULL ELSE (CASE WHEN sum(f.monto_neto) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(sum(f.monto_neto) * 100 AS HUGEINT)) + count(f.monto_neto)) // (2 * count(f.monto_neto))) / 100.0 END AS DECIMAL(38,2)) AS ticket_promedio
FROM stg_ventas f
GROUP BY f.canal
