-- Raw sales lines removed by each staging rule, in rule order.
WITH r AS (
    SELECT order_id IS NULL AS no_key,
           order_id IS NOT NULL AND NOT coalesce(
               regexp_full_match(regexp_replace(fecha, '^[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
               AND try_strptime(regexp_replace(fecha, '^[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '', 'g'), '%Y-%m-%d') IS NOT NULL, false) AS bad_date
    FROM ventas
)
SELECT 'clave_nula' AS motivo, CAST(count(*) FILTER (WHERE no_key) AS BIGINT) AS filas FROM r
UNION ALL
SELECT 'fecha_invalida', CAST(count(*) FILTER (WHERE bad_date) AS BIGINT) FROM r
UNION ALL
SELECT 'duplicado', CAST((SELECT count(*) FROM typed_ventas) - (SELECT count(*) FROM stg_ventas) AS BIGINT)
