-- Raw customers with a key, typed but not yet deduplicated, with the raw sign-up text carried (DuckDB dialect).
SELECT
    customer_id, nombre, ciudad, segmento,
    CASE WHEN regexp_full_match(f, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN CAST(try_strptime(f, '%Y-%m-%d') AS DATE) END AS fecha_registro,
    raw_fecha_registro
FROM (
    SELECT
        regexp_replace(customer_id, '^[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '', 'g') AS customer_id,
        regexp_replace(nombre, '^[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '', 'g') AS nombre,
        regexp_replace(ciudad, '^[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '', 'g') AS ciudad,
        regexp_replace(segmento, '^[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '', 'g') AS segmento,
        regexp_replace(fecha_registro, '^[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '', 'g') AS f,
        fecha_registro AS raw_fecha_registro
    FROM clientes
    WHERE customer_id IS NOT NULL
) trimmed
