"""The whole job from raw sources to published KPIs, and its stored-table steps.

Order: validate casts, land raw tables, stage (views), build the customer,
product and date dimensions, build the fact, publish the KPI views. Every table is
replaced in full by writing a new version and then switching the catalog entry,
so a failure at any step leaves the tables of earlier steps readable and a rerun
gives the same tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercadito.plans import kpis
from mercadito.plans.kpi_views import KPI_VIEWS, view_sql
from mercadito.plans.quality import set_aside_sales, superseded_sales, surviving_sales, validate_casts, with_places
from mercadito.plans.staging import CUSTOMERS, PRODUCTS, SALES, stage_customers, stage_products
from mercadito.plans.staging_views import SALES_AMOUNTS, staging_view
from mercadito.plans.star import (
    DEFAULT_END,
    DEFAULT_START,
    FACT_SALES,
    build_dim_customer,
    build_dim_date,
    build_dim_product,
    build_fact_sales,
)
from mercadito.session import written_once
from mercadito.sources.raw import RAW_SOURCES, load_raw_csv, load_raw_table
from mercadito.sources.sinks import read_csv, write_csv
from mercadito.sources.store import Lakehouse, TableSpec

RAW_NAMES = ("productos", "clientes", "ventas")
STAGED_NAMES = {"productos": "stg_productos", "clientes": "stg_clientes", "ventas": "stg_ventas"}
QUARANTINE = TableSpec("staging", "cuarentena_ventas")


class CastCheckFailed(RuntimeError):
    """Raised when kept raw rows hold numbers staging cannot read."""


def _count(df: DataFrame, **labels: str) -> DataFrame:
    return df.agg(*[F.lit(v).alias(k) for k, v in labels.items()], F.count(F.lit(1)).cast("bigint").alias("filas"))


def _stack(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def require_readable_casts(raw: Mapping[str, DataFrame]) -> None:
    """Stop before any table is replaced when staging would fail on a cast."""
    bad = validate_casts(raw["productos"], raw["ventas"])
    if not bad.isEmpty():
        sample = [tuple(r) for r in bad.limit(5).collect()]
        raise CastCheckFailed(f"unreadable numbers on kept rows, for example {sample}")


def load_raw_sources(store: Lakehouse, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Land the three sources untouched as all-text raw tables; one row count per table.

    A row that can't be read in any of them leaves all three tables as they were.
    """
    bound = [(load_raw_table(sources[name], RAW_SOURCES[name]), TableSpec("raw", name)) for name in RAW_NAMES]
    stored = store.write_tables(bound)
    return _stack([_count(table, tabla=name) for table, name in zip(stored, RAW_NAMES)])


def publish_staging_views(store: Lakehouse) -> DataFrame:
    """Create or replace the three staging views over the raw tables; rows each gives when read back.

    The views are SQL text in the catalog: any session reads them by name, and they follow
    later raw loads.
    """
    specs = {"productos": (PRODUCTS, None), "clientes": (CUSTOMERS, None), "ventas": (SALES, SALES_AMOUNTS)}
    parts = []
    for name, (spec, derive) in specs.items():
        sql = staging_view(spec, store.qualified("raw", name), derive)
        parts.append(_count(store.publish_view("staging", STAGED_NAMES[name], sql), vista=STAGED_NAMES[name]))
    return _stack(parts)


def star_tables(store: Lakehouse) -> dict[str, str]:
    return {
        "fact": store.qualified("analytics", "fact_ventas"),
        "dim_fecha": store.qualified("analytics", "dim_fecha"),
        "dim_producto": store.qualified("analytics", "dim_producto"),
        "dim_cliente": store.qualified("analytics", "dim_cliente"),
    }


def publish_kpi_views(store: Lakehouse) -> DataFrame:
    """Create or replace the five KPI views over the stored star; rows each gives when read back."""
    tables = star_tables(store)
    parts = []
    for view, (_query, template) in KPI_VIEWS.items():
        read_back = store.publish_view("analytics", view, view_sql(template, tables))
        parts.append(_count(read_back, vista=view))
    return _stack(parts)


def rebuild_star(
    store: Lakehouse,
    sources: Mapping[str, DataFrame],
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    fact_partitions: int | None = None,
) -> DataFrame:
    """Run every step in order and return the row count of every table built."""
    bound = {n: load_raw_table(sources[n], RAW_SOURCES[n]) for n in RAW_NAMES}
    require_readable_casts(bound)
    for layer in ("raw", "staging", "analytics"):
        store.ensure_layer(layer)
    load_raw_sources(store, bound).collect()
    publish_staging_views(store)
    build_dim_customer(store, stage_customers(store.read("raw", "clientes")))
    build_dim_product(store, stage_products(store.read("raw", "productos")))
    build_dim_date(store, start, end)
    # Only repeated orders are compared. Other lines go from the raw table to the fact or to the lines set aside.
    lines = with_places(store.read("raw", "ventas"))
    superseded = superseded_sales(lines)
    store.write_table(set_aside_sales(lines, superseded), QUARANTINE)
    # Laying out the fact reads its rows twice, so they are cleaned and stored first.
    build_fact_sales(store, written_once(surviving_sales(lines, superseded), "sales"), partitions=fact_partitions)
    publish_kpi_views(store).collect()
    # The dimensions and the fact hold exactly the staged rows, so the staging views
    # are counted on the stored tables instead of running staging again.
    stored_from = {"productos": "dim_producto", "clientes": "dim_cliente", "ventas": FACT_SALES.name}
    counts = {t: store.read("analytics", t).agg(F.count(F.lit(1)).alias("filas")).cache() for t in stored_from.values()}
    counts["dim_fecha"] = store.read("analytics", "dim_fecha").agg(F.count(F.lit(1)).alias("filas"))
    parts = [_count(store.read("raw", n), capa="raw", tabla=n) for n in RAW_NAMES]
    parts += [
        counts[stored_from[n]].select(F.lit("staging").alias("capa"), F.lit(STAGED_NAMES[n]).alias("tabla"), "filas")
        for n in RAW_NAMES
    ]
    parts += [
        counts[t].select(F.lit("analytics").alias("capa"), F.lit(t).alias("tabla"), "filas")
        for t in ("dim_cliente", "dim_producto", "dim_fecha", FACT_SALES.name)
    ]
    return _stack(parts).select("capa", "tabla", F.col("filas").cast("bigint").alias("filas"))


def rebuild_from_csv(store: Lakehouse, csv_dir: str) -> DataFrame:
    """Rebuild everything from CSV folders ``csv_dir/productos``, ``clientes`` and ``ventas``."""
    sources = {n: load_raw_csv(store.spark, f"{csv_dir.rstrip('/')}/{n}", RAW_SOURCES[n]) for n in RAW_NAMES}
    return rebuild_star(store, sources)


def stored_star(store: Lakehouse) -> dict[str, DataFrame]:
    return {t: store.read("analytics", t) for t in ("dim_cliente", "dim_producto", "dim_fecha", "fact_ventas")}


KPI_QUERIES = {
    "kpi_monthly_sales": lambda s: kpis.monthly_sales(s["fact_ventas"]),
    "kpi_category_margin": lambda s: kpis.category_margin(s["fact_ventas"], s["dim_producto"]),
    "kpi_channel_sales": lambda s: kpis.channel_sales(s["fact_ventas"]),
    "kpi_segment_sales": lambda s: kpis.segment_sales(s["fact_ventas"], s["dim_cliente"]),
    "kpi_top_customers": lambda s: kpis.top_customers(s["fact_ventas"], s["dim_cliente"]),
}


def export_kpis_csv(store: Lakehouse, folder: str) -> DataFrame:
    """Write each KPI of the stored star to ``folder/<kpi>`` as CSV with a header; rows read back per KPI."""
    star = stored_star(store)
    spark = store.spark
    parts = []
    for name, build in KPI_QUERIES.items():
        kpi = build(star)
        path = f"{folder.rstrip('/')}/{name}"
        write_csv(kpi, path)
        read_back = read_csv(spark, path, kpi.schema)
        parts.append(_count(read_back, kpi=name))
    return _stack(parts)
