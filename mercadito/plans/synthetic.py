"""Rebuild the whole star from generated CSV sources and check that nothing is lost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercadito.plans import audits, kpis, pipeline
from mercadito.plans.generate import gen_customers, gen_products, gen_sales
from mercadito.sources.sinks import write_csv
from mercadito.sources.store import Lakehouse


class SyntheticBuildFailed(AssertionError):
    """Raised when the rebuilt star loses generated rows or breaks a declared key."""


def build_from_generated(
    store: Lakehouse, n_products: int = 200, n_customers: int = 5000, n_sales: int = 300_000, seed: int = 42
) -> DataFrame:
    """Generate, write as CSV folders with a header, rebuild from the files; return the rebuild's counts."""
    spark = store.spark
    products = gen_products(spark, n_products, seed)
    customers = gen_customers(spark, n_customers, seed)
    sales = gen_sales(products, customers, n_sales, seed)
    folder = f"{store.root}/fuentes"
    for name, df in (("productos", products), ("clientes", customers), ("ventas", sales)):
        write_csv(df, f"{folder}/{name}")
    counts = pipeline.rebuild_from_csv(store, folder).cache()
    expected = {"productos": n_products, "clientes": n_customers, "ventas": n_sales}
    got = {(r["capa"], r["tabla"]): r["filas"] for r in counts.collect()}
    lost = {
        t: got.get(k)
        for t, n in expected.items()
        for k in (("raw", t), ("staging", pipeline.STAGED_NAMES[t]))
        if got.get(k) != n
    }
    if lost:
        raise SyntheticBuildFailed(f"row counts differ from the generated sizes: {lost}")
    star = pipeline.stored_star(store)
    broken = audits.audit_constraints(star).where(F.col("filas_invalidas") != 0)
    if not broken.isEmpty():
        raise SyntheticBuildFailed(f"constraint audit failed: {[tuple(r) for r in broken.collect()]}")
    orders = kpis.channel_sales(star["fact_ventas"]).agg(F.sum("num_ordenes")).first()[0]
    if orders != n_sales:
        raise SyntheticBuildFailed(f"channel KPI counts {orders} orders, expected {n_sales}")
    return counts
