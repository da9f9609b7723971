"""The five published KPI views, as Spark SQL over the stored star.

Views are SQL text, so every read resolves the tables stored at that moment: a
view changes only after the star is rebuilt. Like the DataFrame KPIs, each view
aggregates the fact per dimension key before joining. Averages and percentages
are rounded exactly from whole-number quotients.
"""

from __future__ import annotations

# Exact mean of the non-NULL values summed in `s` and counted in `n`, rounded to
# 2 places half away from zero.
_MEAN = (
    "CAST(CASE WHEN {n} = 0 THEN NULL ELSE CAST((CASE WHEN {s} < 0 THEN -1 ELSE 1 END) * "
    "((2 * abs(CAST({s} * 100 AS DECIMAL(38,0))) + {n}) div (2 * {n})) AS DECIMAL(38,0)) * 0.01BD END "
    "AS DECIMAL(38,2))"
)

MONTHLY_SALES = """
SELECT d.anio, d.mes, d.nombre_mes,
       CAST(sum(f.n) AS BIGINT) AS num_ordenes,
       CAST(round(sum(f.s), 2) AS DECIMAL(38,2)) AS ventas_netas,
       {mean} AS ticket_promedio
FROM (SELECT fecha, count(1) AS n, sum(monto_neto) AS s, count(monto_neto) AS c
      FROM {fact} GROUP BY fecha) f
JOIN {dim_fecha} d ON f.fecha = d.fecha
GROUP BY d.anio, d.mes, d.nombre_mes
""".replace("{mean}", _MEAN.format(s="sum(f.s)", n="sum(f.c)"))

CATEGORY_MARGIN = """
SELECT categoria,
       CAST(round(sum(net), 2) AS DECIMAL(38,2)) AS ventas_netas,
       CAST(round(sum(cost), 2) AS DECIMAL(38,2)) AS costo_total,
       CAST(round(sum(margin), 2) AS DECIMAL(38,2)) AS margen,
       CAST(CASE WHEN sum(net) IS NULL OR sum(margin) IS NULL OR sum(net) = 0 THEN NULL
            ELSE CAST((CASE WHEN (sum(margin) < 0) <> (sum(net) < 0) THEN -1 ELSE 1 END)
                 * ((2 * abs(CAST(sum(margin) * 10000 AS DECIMAL(38,0))) * 10 + abs(CAST(sum(net) * 100 AS DECIMAL(38,0))))
                    div (2 * abs(CAST(sum(net) * 100 AS DECIMAL(38,0))))) AS DECIMAL(38,0)) * 0.1BD END AS DECIMAL(38,1)) AS margen_pct
FROM (
    SELECT p.categoria,
           f.net,
           CAST(f.qty AS DECIMAL(20,0)) * p.costo_unitario AS cost,
           f.net_both - CAST(f.qty_both AS DECIMAL(20,0)) * p.costo_unitario AS margin
    FROM (SELECT product_id, sum(monto_neto) AS net, sum(cantidad) AS qty,
                 sum(CASE WHEN monto_neto IS NOT NULL AND cantidad IS NOT NULL THEN monto_neto END) AS net_both,
                 sum(CASE WHEN monto_neto IS NOT NULL AND cantidad IS NOT NULL THEN cantidad END) AS qty_both
          FROM {fact} GROUP BY product_id) f
    JOIN {dim_producto} p ON f.product_id = p.product_id
) per_product
GROUP BY categoria
"""

CHANNEL_SALES = """
SELECT canal, CAST(count(1) AS BIGINT) AS num_ordenes,
       CAST(round(sum(monto_neto), 2) AS DECIMAL(38,2)) AS ventas_netas,
       {mean} AS ticket_promedio
FROM {fact}
GROUP BY canal
""".replace("{mean}", _MEAN.format(s="sum(monto_neto)", n="count(monto_neto)"))

SEGMENT_SALES = """
SELECT c.segmento, CAST(count(1) AS BIGINT) AS clientes_activos,
       CAST(round(sum(f.net), 2) AS DECIMAL(38,2)) AS ventas_netas
FROM (SELECT customer_id, sum(monto_neto) AS net FROM {fact} GROUP BY customer_id) f
JOIN {dim_cliente} c ON f.customer_id = c.customer_id
GROUP BY c.segmento
"""

TOP_CUSTOMERS = """
SELECT c.customer_id, c.nombre, c.ciudad, c.segmento,
       CAST(round(f.net, 2) AS DECIMAL(38,2)) AS valor_total
FROM (SELECT customer_id, sum(monto_neto) AS net FROM {fact} GROUP BY customer_id) f
JOIN {dim_cliente} c ON f.customer_id = c.customer_id
ORDER BY valor_total DESC NULLS LAST, c.customer_id
LIMIT 10
"""

# View name -> (query it publishes, SQL template).
KPI_VIEWS = {
    "kpi_ventas_mensuales": ("kpi_monthly_sales", MONTHLY_SALES),
    "kpi_margen_categoria": ("kpi_category_margin", CATEGORY_MARGIN),
    "kpi_ventas_canal": ("kpi_channel_sales", CHANNEL_SALES),
    "kpi_ventas_segmento": ("kpi_segment_sales", SEGMENT_SALES),
    "kpi_top_clientes": ("kpi_top_customers", TOP_CUSTOMERS),
}


def view_sql(template: str, tables: dict[str, str]) -> str:
    """Fill a view template with qualified table names (``fact``, ``dim_fecha``, ...)."""
    return template.format(**tables)
