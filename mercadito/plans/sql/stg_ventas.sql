-- Staged sales: one typed sale per trimmed order_id, with gross and net amounts (DuckDB dialect).
SELECT
    order_id, fecha, customer_id, product_id, cantidad, precio_unitario, descuento, canal,
    CAST(CAST(cantidad AS DECIMAL(19,0)) * precio_unitario AS DECIMAL(20,4)) AS monto_bruto,
    CAST(round(CAST(CAST(cantidad AS DECIMAL(19,0)) * precio_unitario AS DECIMAL(20,4)) * (1 - descuento), 2) AS DECIMAL(18,2)) AS monto_neto
FROM typed_ventas
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY fecha NULLS LAST, customer_id NULLS LAST, product_id NULLS LAST, cantidad NULLS LAST,
             precio_unitario NULLS LAST, descuento NULLS LAST, canal NULLS LAST
) = 1
