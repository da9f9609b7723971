-- The five smallest staged order ids, as the raw line that survived and as staged text.
WITH s AS (
    SELECT * FROM (
        SELECT *, CAST(round(CAST(CAST(cantidad AS DECIMAL(19,0)) * precio_unitario AS DECIMAL(20,4)) * (1 - descuento), 2) AS DECIMAL(18,2)) AS monto_neto
        FROM typed_ventas
        QUALIFY row_number() OVER (
            PARTITION BY order_id
            ORDER BY fecha NULLS LAST, customer_id NULLS LAST, product_id NULLS LAST, cantidad NULLS LAST,
                     precio_unitario NULLS LAST, descuento NULLS LAST, canal NULLS LAST,
                     raw_fecha NULLS LAST, raw_cantidad NULLS LAST, raw_precio_unitario NULLS LAST) = 1
    ) ORDER BY order_id LIMIT 5
)
SELECT 'ANTES (raw)' AS etapa, raw_fecha AS fecha, raw_cantidad AS cantidad, raw_precio_unitario AS precio_unitario,
       CAST(NULL AS VARCHAR) AS monto_neto
FROM s
UNION ALL
SELECT 'DESPUÉS (staging)', strftime(fecha, '%Y-%m-%d'), CAST(cantidad AS VARCHAR), CAST(precio_unitario AS VARCHAR),
       CAST(monto_neto AS VARCHAR)
FROM s
