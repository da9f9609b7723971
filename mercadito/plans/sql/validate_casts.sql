-- Values on kept raw rows that staging cannot read as numbers.
WITH p AS (
    SELECT product_id AS clave, 'costo_unitario' AS columna, costo_unitario AS valor,
           regexp_replace(costo_unitario, '^[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '', 'g') AS t, 'dec18' AS kind
    FROM productos WHERE product_id IS NOT NULL
), v AS (
    SELECT order_id, cantidad, precio_unitario, descuento
    FROM ventas
    WHERE order_id IS NOT NULL
      AND regexp_full_match(regexp_replace(fecha, '^[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
      AND try_strptime(regexp_replace(fecha, '^[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '', 'g'), '%Y-%m-%d') IS NOT NULL
), cells AS (
    SELECT 'productos' AS tabla, clave, columna, valor, t, kind FROM p
    UNION ALL SELECT 'ventas', order_id, 'cantidad', cantidad, regexp_replace(cantidad, '^[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '', 'g'), 'int' FROM v
    UNION ALL SELECT 'ventas', order_id, 'precio_unitario', precio_unitario, regexp_replace(precio_unitario, '^[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '', 'g'), 'dec18' FROM v
    UNION ALL SELECT 'ventas', order_id, 'descuento', descuento, regexp_replace(descuento, '^[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '', 'g'), 'dec5' FROM v
)
SELECT tabla, clave, columna, valor FROM cells
WHERE NOT CASE kind
    WHEN 'int' THEN (t IS NULL OR t = '' OR (regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL))
    WHEN 'dec5' THEN (t IS NULL OR t = '' OR (regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') AND TRY_CAST(t AS DECIMAL(5,4)) IS NOT NULL))
    ELSE (t IS NULL OR t = '' OR (regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') AND TRY_CAST(t AS DECIMAL(18,4)) IS NOT NULL))
END
