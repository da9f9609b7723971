-- Net sales per channel from 2025-01-01 to 2025-03-31, both included.
SELECT canal, CAST(round(sum(monto_neto), 2) AS DECIMAL(38,2)) AS ventas
FROM stg_ventas WHERE fecha BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
GROUP BY canal
