"""Invariants between queries: counts that must add up across related results."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from mercadito.jobs import Sources
from mercadito.plans import kpis, quality


def total(df, column):
    return df.agg(F.sum(column)).first()[0]


def test_dropped_and_quarantined_lines_add_up(spark, small_dir):
    s = Sources(spark, small_dir)
    raw = s.raw("ventas")
    drops = {r["motivo"]: r["filas"] for r in quality.sales_drop_counts(raw).collect()}
    assert set(drops) == {"clave_nula", "fecha_invalida", "duplicado"}
    assert raw.count() == s.sales.count() + sum(drops.values())
    lines = quality.with_places(raw)
    quarantined = quality.set_aside_sales(lines, quality.superseded_sales(lines))
    per_reason = {r["motivo"]: r["count"] for r in quarantined.groupBy("motivo").count().collect()}
    assert {k: per_reason.get(k, 0) for k in drops} == drops
    assert quarantined.count() + s.sales.count() == raw.count()


def test_channel_counts_cover_the_fact_and_months(spark, small_dir):
    fact = Sources(spark, small_dir).fact
    assert total(kpis.channel_sales(fact), "num_ordenes") == fact.count()
    monthly = {(r["anio"], r["mes"]): r["num_ordenes"] for r in kpis.monthly_sales(fact).collect()}
    per_channel = kpis.channel_monthly(fact).groupBy("anio", "mes").agg(F.sum("num_ordenes").alias("n"))
    assert {(r["anio"], r["mes"]): r["n"] for r in per_channel.collect()} == monthly
    assert total(kpis.daily_sales(fact), "num_ordenes") == sum(monthly.values())


def test_buyers_and_inactive_customers_make_the_dimension(spark, small_dir):
    s = Sources(spark, small_dir)
    buyers = total(kpis.segment_sales(s.fact, s.customers), "clientes_activos")
    assert buyers + kpis.inactive_customers(s.fact, s.customers).count() == s.customers.count()


def test_subcategories_add_up_to_their_category(spark, small_dir):
    s = Sources(spark, small_dir)
    categories = {r["categoria"]: r["ventas_netas"] for r in kpis.category_margin(s.fact, s.products).collect()}
    per_sub = kpis.subcategory_margin(s.fact, s.products)
    subcategories = per_sub.groupBy("categoria").agg(F.sum("ventas_netas").alias("v"))
    for r in subcategories.collect():
        # Each subcategory is rounded on its own, so the sum may differ by a cent per subcategory.
        assert abs(r["v"] - categories[r["categoria"]]) <= Decimal("0.01") * 20


def test_ytd_total_never_decreases_without_negative_months(spark, small_dir):
    fact = Sources(spark, small_dir).fact
    rows = kpis.ytd_running_sales(kpis.monthly_sales(fact)).collect()
    by_year = {}
    for r in rows:
        by_year.setdefault(r["anio"], []).append(r)
    for months in by_year.values():
        if all((m["ventas_netas"] or 0) >= 0 for m in months):
            running = [m["acumulado_anio"] for m in months if m["acumulado_anio"] is not None]
            assert running == sorted(running)


def test_a_wider_range_never_drops_a_channel(spark, small_dir):
    fact = Sources(spark, small_dir).fact
    narrow = {r["canal"] for r in kpis.channel_sales_in_range(fact, "2025-01-01", "2025-03-31").collect()}
    wide = {r["canal"] for r in kpis.channel_sales_in_range(fact, "2024-07-01", "2025-06-30").collect()}
    assert narrow <= wide
