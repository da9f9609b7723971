-- Name, city and total of the ten best known customers.
SELECT nombre, ciudad, valor_total FROM (
    SELECT c.customer_id, c.nombre, c.ciudad, CAST(round(sum(f.monto_neto), 2) AS DECIMAL(38,2)) AS valor_total
    FROM stg_ventas f JOIN stg_clientes c ON f.customer_id = c.customer_id
    GROUP BY c.customer_id, c.nombre, c.ciudad
    ORDER BY valor_total DESC NULLS LAST, c.customer_id
    LIMIT 10
)
