-- Net sales and orders per channel, largest first.
SELECT canal, CAST(round(sum(monto_neto), 2) AS DECIMAL(38,2)) AS ventas_netas, CAST(count(*) AS BIGINT) AS num_ordenes
FROM stg_ventas GROUP BY canal
ORDER BY ventas_netas DESC NULLS LAST, canal
