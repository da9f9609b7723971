-- Every raw sales line staging does not keep, with the reason.
SELECT order_id, fecha, customer_id, product_id, cantidad, precio_unitario, descuento, canal, archivo, cargado_en,
       'clave_nula' AS motivo
FROM ventas WHERE order_id IS NULL
UNION ALL
SELECT order_id, fecha, customer_id, product_id, cantidad, precio_unitario, descuento, canal, archivo, cargado_en,
       'fecha_invalida'
FROM ventas
WHERE order_id IS NOT NULL AND NOT coalesce(
    regexp_full_match(regexp_replace(fecha, '^[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
    AND try_strptime(regexp_replace(fecha, '^[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '', 'g'), '%Y-%m-%d') IS NOT NULL, false)
UNION ALL
SELECT raw_order_id, raw_fecha, raw_customer_id, raw_product_id, raw_cantidad, raw_precio_unitario, raw_descuento,
       raw_canal, archivo, cargado_en, 'duplicado'
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY fecha NULLS LAST, customer_id NULLS LAST, product_id NULLS LAST, cantidad NULLS LAST,
                 precio_unitario NULLS LAST, descuento NULLS LAST, canal NULLS LAST,
                 cargado_en NULLS LAST, archivo NULLS LAST, raw_order_id NULLS LAST) AS rk
    FROM typed_ventas
) ranked
WHERE rk > 1
