"""Estimates within their bounds, models against brute force, and the incremental load."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import functions as F

from mercadito.jobs import Sources
from mercadito.operators.recipe import stage
from mercadito.plans import analytics, custom, incremental, kpis
from mercadito.plans.staging import SALES_WITH_LINEAGE


def test_distinct_customer_estimates_within_five_percent(spark, medium_dir):
    fact = Sources(spark, medium_dir).fact
    estimate = analytics.approx_active_customers_monthly(fact)
    exact = (
        fact.where(kpis.DEFAULT_CALENDAR.covers())
        .groupBy(F.year("fecha").alias("anio"), F.month("fecha").alias("mes"))
        .agg(F.count_distinct("customer_id").alias("exact"))
    )
    rows = estimate.join(exact, ["anio", "mes"]).collect()
    assert len(rows) == estimate.count() == 24
    for r in rows:
        assert abs(r["clientes_aprox"] - r["exact"]) <= 0.05 * r["exact"]


def test_quantile_estimates_within_one_percent(spark, medium_dir):
    fact = Sources(spark, medium_dir).fact
    estimates = {r["canal"]: r for r in analytics.approx_ticket_quantiles_by_channel(fact).collect()}
    values = fact.where(F.col("monto_neto").isNotNull()).select("canal", F.col("monto_neto").cast("double")).toPandas()
    channels = {None if c is None or c != c else c for c in values["canal"].unique()}
    assert set(estimates) == channels
    for canal, group in values.groupby(values["canal"].fillna("<null>")):
        key = None if canal == "<null>" else canal
        ordered = np.sort(group["monto_neto"].to_numpy())
        for q, column in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = ordered[int(np.ceil(q * len(ordered))) - 1]
            assert abs(estimates[key][column] - exact) <= 0.01 * abs(exact) + 1e-9, (canal, q)


def test_every_channel_is_forecast_for_the_months_after_the_history(spark):
    # Made up: a steady channel, one that stopped in March, and one with two months.
    sold = {"Web": {1: 10, 2: 20, 3: 30, 4: 40, 5: 50, 6: 60}, "App": {1: 50, 2: 30, 3: 10}, None: {5: 7, 6: 9}}
    rows = [(c, f"2025-{m:02d}-03", str(v)) for c, months in sold.items() for m, v in months.items()]
    fact = spark.createDataFrame(rows, "canal string, fecha string, monto_neto string")
    fact = fact.select("canal", F.to_date("fecha").alias("fecha"), F.col("monto_neto").cast("decimal(18,2)").alias("monto_neto"))
    found = {(r.canal, r.anio, r.mes): float(r.ventas_previstas) for r in analytics.monthly_sales_forecast(fact, 2).collect()}
    line = np.polyfit(range(1, 7), [50, 30, 10, 0, 0, 0], 1)
    stopped = [max(round(float(np.polyval(line, m)), 2), 0.0) for m in (7, 8)]
    assert found == {
        ("Web", 2025, 7): 70.0, ("Web", 2025, 8): 80.0,
        ("App", 2025, 7): stopped[0], ("App", 2025, 8): stopped[1],
        (None, 2025, 7): 8.0, (None, 2025, 8): 8.0,
    }


def test_rfm_clusters_cover_every_known_buyer(spark, small_dir):
    s = Sources(spark, small_dir)
    clusters = analytics.customer_rfm_clusters(s.fact, s.customers, k=3)
    buyers = s.fact.join(s.customers, "customer_id", "left_semi").select("customer_id").distinct()
    assert clusters.count() == buyers.count()
    assert {r[0] for r in clusters.select("cluster").distinct().collect()} <= {0, 1, 2}
    again = analytics.customer_rfm_clusters(s.fact, s.customers, k=3)
    assert clusters.exceptAll(again).isEmpty()


def test_custom_kpi_reproduces_a_built_in_one(spark, small_dir):
    s = Sources(spark, small_dir)
    definition = custom.KpiDefinition(by=("segmento",), measures=("clientes_activos", "ventas_netas"))
    got = custom.custom_kpi(s.fact, {"cliente": s.customers}, definition)
    expected = kpis.segment_sales(s.fact, s.customers)
    assert sorted(got.collect(), key=repr) == sorted(expected.collect(), key=repr)
    monthly = custom.custom_kpi(
        s.fact, {}, custom.KpiDefinition(by=("anio", "mes", "nombre_mes"), measures=("num_ordenes", "ventas_netas", "ticket_promedio"))
    )
    assert sorted(monthly.collect(), key=repr) == sorted(kpis.monthly_sales(s.fact).collect(), key=repr)


def test_generic_recipe_keeps_the_surviving_lineage(spark, small_dir):
    s = Sources(spark, small_dir)
    with_lineage = stage(s.raw("ventas"), SALES_WITH_LINEAGE)
    assert with_lineage.drop("archivo", "cargado_en").exceptAll(s.sales).isEmpty()
    assert with_lineage.where(F.col("archivo").isNull()).count() == 0
