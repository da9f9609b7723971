-- Staged customers: one typed row per trimmed customer_id; unreadable sign-up dates become NULL (DuckDB dialect).
SELECT customer_id, nombre, ciudad, segmento, fecha_registro
FROM typed_clientes
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY nombre NULLS LAST, ciudad NULLS LAST, segmento NULLS LAST, fecha_registro NULLS LAST
) = 1
