-- Raw sales lines that staging keeps (key present, readable date), typed but not yet deduplicated,
-- with every raw column carried as raw_<name> (DuckDB dialect).
SELECT
    order_id, fecha, customer_id, product_id,
    CASE WHEN regexp_full_match(cantidad, '[+-]?[0-9]+') THEN TRY_CAST(cantidad AS BIGINT) END AS cantidad,
    CASE WHEN regexp_full_match(precio_unitario, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
         THEN TRY_CAST(precio_unitario AS DECIMAL(18,4)) END AS precio_unitario,
    CASE WHEN regexp_full_match(descuento, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
         THEN TRY_CAST(descuento AS DECIMAL(5,4)) END AS descuento,
    canal,
    raw_order_id, raw_fecha, raw_customer_id, raw_product_id, raw_cantidad, raw_precio_unitario, raw_descuento, raw_canal,
    archivo, cargado_en
FROM (
    SELECT
        regexp_replace(order_id, '^[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '', 'g') AS order_id,
        CASE WHEN regexp_full_match(regexp_replace(fecha, '^[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
             THEN CAST(try_strptime(regexp_replace(fecha, '^[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS fecha,
        regexp_replace(customer_id, '^[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '', 'g') AS customer_id,
        regexp_replace(product_id, '^[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '', 'g') AS product_id,
        regexp_replace(cantidad, '^[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '', 'g') AS cantidad,
        regexp_replace(precio_unitario, '^[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '', 'g') AS precio_unitario,
        regexp_replace(descuento, '^[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '', 'g') AS descuento,
        regexp_replace(canal, '^[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '', 'g') AS canal,
        order_id AS raw_order_id, fecha AS raw_fecha, customer_id AS raw_customer_id, product_id AS raw_product_id,
        cantidad AS raw_cantidad, precio_unitario AS raw_precio_unitario, descuento AS raw_descuento, canal AS raw_canal,
        archivo, cargado_en
    FROM ventas
    WHERE order_id IS NOT NULL
) trimmed
WHERE fecha IS NOT NULL
