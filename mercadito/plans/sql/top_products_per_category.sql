-- The three best-selling products of every category.
WITH s AS (
    SELECT p.categoria, p.product_id, CAST(round(sum(f.monto_neto), 2) AS DECIMAL(38,2)) AS ventas_netas
    FROM stg_ventas f JOIN stg_productos p ON f.product_id = p.product_id
    GROUP BY p.categoria, p.product_id
)
SELECT categoria, posicion, product_id, ventas_netas FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY categoria ORDER BY ventas_netas DESC NULLS LAST, product_id) AS BIGINT) AS posicion
    FROM s
) WHERE posicion <= 3
