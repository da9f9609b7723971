-- Per loaded file: load time, lines, lines without key, lines with an unreadable date, and the date span.
WITH r AS (
    SELECT archivo, cargado_en, order_id,
           CASE WHEN regexp_full_match(regexp_replace(fecha, '^[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN CAST(try_strptime(regexp_replace(fecha, '^[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS d
    FROM ventas
)
SELECT archivo, max(cargado_en) AS cargado_en, CAST(count(*) AS BIGINT) AS filas,
       CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS sin_clave,
       CAST(count(*) FILTER (WHERE order_id IS NOT NULL AND d IS NULL) AS BIGINT) AS fecha_invalida,
       min(d) AS fecha_min, max(d) AS fecha_max
FROM r GROUP BY archivo
