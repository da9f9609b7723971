-- Staged products: one typed row per trimmed product_id (DuckDB dialect).
SELECT product_id, nombre, categoria, subcategoria, costo_unitario, marca
FROM (
    SELECT
        product_id, nombre, categoria, subcategoria,
        CASE WHEN regexp_full_match(costo_unitario, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
             THEN TRY_CAST(costo_unitario AS DECIMAL(18,4)) END AS costo_unitario,
        marca
    FROM (
        SELECT
            regexp_replace(product_id, '^[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '', 'g') AS product_id,
            regexp_replace(nombre, '^[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '', 'g') AS nombre,
            regexp_replace(categoria, '^[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '', 'g') AS categoria,
            regexp_replace(subcategoria, '^[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '', 'g') AS subcategoria,
            regexp_replace(costo_unitario, '^[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '', 'g') AS costo_unitario,
            regexp_replace(marca, '^[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+|[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]+$', '', 'g') AS marca
        FROM productos
        WHERE product_id IS NOT NULL
    ) trimmed
) typed
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY nombre NULLS LAST, categoria NULLS LAST, subcategoria NULLS LAST, costo_unitario NULLS LAST, marca NULLS LAST
) = 1
