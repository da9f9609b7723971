-- Rows of each of the five KPIs.
SELECT 'kpi_monthly_sales' AS kpi, CAST(count(*) AS BIGINT) AS filas FROM (
    SELECT d.anio, d.mes FROM stg_ventas f JOIN dim_fecha d ON f.fecha = d.fecha GROUP BY d.anio, d.mes)
UNION ALL SELECT 'kpi_category_margin', count(*) FROM (
    SELECT p.categoria FROM stg_ventas f JOIN stg_productos p ON f.product_id = p.product_id GROUP BY p.categoria)
UNION ALL SELECT 'kpi_channel_sales', count(*) FROM (SELECT canal FROM stg_ventas GROUP BY canal)
UNION ALL SELECT 'kpi_segment_sales', count(*) FROM (
    SELECT c.segmento FROM stg_ventas f JOIN stg_clientes c ON f.customer_id = c.customer_id GROUP BY c.segmento)
UNION ALL SELECT 'kpi_top_customers', least(10, count(*)) FROM (
    SELECT c.customer_id FROM stg_ventas f JOIN stg_clientes c ON f.customer_id = c.customer_id GROUP BY c.customer_id)
