-- Staged customers whose surviving raw sign-up text is not a readable date.
SELECT customer_id, raw_fecha_registro AS fecha_registro_texto FROM (
    SELECT * FROM typed_clientes
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY nombre NULLS LAST, ciudad NULLS LAST, segmento NULLS LAST, fecha_registro NULLS LAST, raw_fecha_registro NULLS LAST
    ) = 1
) s
WHERE fecha_registro IS NULL AND raw_fecha_registro IS NOT NULL AND regexp_replace(raw_fecha_registro, '^[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '', 'g') <> ''
