"""User-defined KPIs over the stored star, without reprocessing the data.

A definition names the grouping columns (from the fact or a dimension), the
measures, an order and an optional limit. The fact is aggregated first to one row
per grouping key and dimension key, then joined to the dimensions it needs, then
aggregated again, as the built-in KPIs do.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercadito.functions.money import MONEY, round_ratio
from mercadito.operators.joins import broadcast_bounded
from mercadito.plans.kpis import DEFAULT_CALENDAR, Calendar

FACT_COLUMNS = ("order_id", "fecha", "customer_id", "product_id", "cantidad", "precio_unitario", "descuento", "canal")
# Columns each dimension offers, as named in a definition, and their source column.
DIMENSION_COLUMNS = {
    "producto": (
        "product_id",
        {"nombre_producto": "nombre", "categoria": "categoria", "subcategoria": "subcategoria", "marca": "marca"},
    ),
    "cliente": ("customer_id", {"nombre_cliente": "nombre", "ciudad": "ciudad", "segmento": "segmento"}),
    "fecha": (
        "fecha",
        {"anio": "anio", "trimestre": "trimestre", "mes": "mes", "nombre_mes": "nombre_mes", "dia_semana": "dia_semana"},
    ),
}
MEASURES = ("num_ordenes", "ventas_netas", "ventas_brutas", "unidades", "ticket_promedio", "clientes_activos")


@dataclass(frozen=True)
class KpiDefinition:
    """``order_by`` entries are output columns; a leading '-' sorts descending (NULLs last)."""

    by: tuple[str, ...]
    measures: tuple[str, ...] = ("num_ordenes", "ventas_netas")
    order_by: tuple[str, ...] = ()
    limit: int | None = None


def _dimension_of(column: str) -> str | None:
    for dim, (_key, columns) in DIMENSION_COLUMNS.items():
        if column in columns:
            return dim
    if column in FACT_COLUMNS:
        return None
    raise ValueError(f"unknown column {column!r}")


def _order(spec: str) -> Column:
    return F.col(spec[1:]).desc_nulls_last() if spec.startswith("-") else F.col(spec).asc_nulls_last()


def custom_kpi(
    fact: DataFrame,
    dimensions: Mapping[str, DataFrame],
    definition: KpiDefinition,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Evaluate a KPI definition. ``dimensions`` maps 'producto' and 'cliente' to their tables;
    date columns come from the calendar. Joins are inner: sales without a match are left out."""
    unknown = set(definition.measures) - set(MEASURES)
    if unknown:
        raise ValueError(f"unknown measures {sorted(unknown)}")
    needed = {d for c in definition.by if (d := _dimension_of(c)) is not None}
    fact_keys = [c for c in definition.by if c in FACT_COLUMNS]
    keys = list(dict.fromkeys(fact_keys + [DIMENSION_COLUMNS[d][0] for d in sorted(needed)]))
    if "clientes_activos" in definition.measures and "customer_id" not in keys:
        keys.append("customer_id")
    source = fact.where(calendar.covers()) if "fecha" in needed else fact
    partials = source.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_orders"),
        F.sum("monto_neto").alias("_net"),
        F.count("monto_neto").alias("_net_n"),
        F.sum("monto_bruto").alias("_gross"),
        F.sum("cantidad").alias("_qty"),
    )
    joined = partials
    for dim in sorted(needed):
        key, columns = DIMENSION_COLUMNS[dim]
        wanted = [F.col(src).alias(name) for name, src in columns.items() if name in definition.by]
        if dim == "fecha":
            table = broadcast_bounded(calendar.frame(fact.sparkSession).select(key, *wanted), calendar.days)
        else:
            table = dimensions[dim].select(key, *wanted)
        joined = joined.join(table, key, "inner")
    grouped = joined.groupBy(*definition.by).agg(
        F.sum("_orders").alias("_orders"),
        F.sum("_net").alias("_net"),
        F.sum("_net_n").alias("_net_n"),
        F.sum("_gross").alias("_gross"),
        F.sum("_qty").alias("_qty"),
        *([F.count_distinct("customer_id").alias("_buyers")] if "clientes_activos" in definition.measures else []),
    )
    measure = {
        "num_ordenes": F.col("_orders").cast("bigint"),
        "ventas_netas": F.round("_net", 2).cast(MONEY),
        "ventas_brutas": F.round("_gross", 2).cast(MONEY),
        "unidades": F.col("_qty").cast("bigint"),
        "ticket_promedio": round_ratio(F.col("_net"), F.col("_net_n"), 2).cast(MONEY),
        "clientes_activos": F.col("_buyers").cast("bigint") if "clientes_activos" in definition.measures else None,
    }
    out = grouped.select(*definition.by, *[measure[m].alias(m) for m in definition.measures])
    if definition.order_by:
        out = out.orderBy(*[_order(o) for o in definition.order_by])
    return out.limit(definition.limit) if definition.limit else out
