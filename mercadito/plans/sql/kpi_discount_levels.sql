-- Orders, gross, net and discount given per discount level.
SELECT descuento,
       CAST(count(*) AS BIGINT) AS num_ordenes,
       CAST(round(sum(monto_bruto), 2) AS DECIMAL(38,2)) AS ventas_brutas,
       CAST(round(sum(monto_neto), 2) AS DECIMAL(38,2)) AS ventas_netas,
       CAST(round(sum(monto_bruto - monto_neto), 2) AS DECIMAL(38,2)) AS descuento_total
FROM stg_ventas
GROUP BY descuento
