"""Stored tables: replacement, guards, declared keys, layout, pruning and plan shape."""

from __future__ import annotations

import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from mercadito.jobs import Sources
from mercadito.plans import audits, kpis, pipeline, quality
from mercadito.plans.staging import stage_sales
from mercadito.sources.raw import RAW_SOURCES, load_raw_table
from mercadito.sources.store import Lakehouse


def new_store(spark, tmp_path) -> Lakehouse:
    return Lakehouse(spark, str(tmp_path / "store"), prefix=f"t{uuid.uuid4().hex[:6]}_")


def ordered(df) -> list:
    return sorted(df.collect(), key=repr)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def built(spark, small_dir, tmp_path_factory):
    sources = Sources(spark, small_dir)
    store = Lakehouse(spark, str(tmp_path_factory.mktemp("built")), prefix="built_")
    counts = {(r["capa"], r["tabla"]): r["filas"] for r in pipeline.rebuild_star(store, sources.raw_tables).collect()}
    return sources, store, counts


def test_rebuild_counts_and_fact_layout(built):
    sources, store, counts = built
    fact = store.read("analytics", "fact_ventas")
    assert counts[("analytics", "fact_ventas")] == fact.count() == sources.sales.count()
    assert counts[("analytics", "dim_fecha")] == 731
    props = store.declared("analytics", "fact_ventas")
    assert props["foreign_keys"] == "customer_id->dim_cliente.customer_id,product_id->dim_producto.product_id,fecha->dim_fecha.fecha"
    location = Path(store.location("analytics", "fact_ventas").removeprefix("file:"))
    day_folders = [p for p in location.iterdir() if p.name.startswith("fecha=")]
    assert len(day_folders) == fact.select("fecha").distinct().count()
    layout = audits.layout_profile(fact)
    assert layout.agg(F.sum("filas")).first()[0] == fact.count()
    assert layout.where(F.col("archivos") < 1).count() == 0


def test_files_are_sorted_by_channel_then_product_within_a_day(spark, built):
    _, store, _ = built
    fact = store.read("analytics", "fact_ventas").withColumn("_file", F.col("_metadata.file_path"))
    per_file = fact.groupBy("_file").agg(F.collect_list(F.struct("canal", "product_id")).alias("rows"))
    for row in per_file.limit(20).collect():
        keys = [(r["canal"] or "", r["product_id"]) for r in row["rows"]]
        assert keys == sorted(keys)


def test_exported_csv_reads_back_as_the_kpi(spark, built, tmp_path):
    _, store, _ = built
    counts = {r["kpi"]: r["filas"] for r in pipeline.export_kpis_csv(store, str(tmp_path / "out")).collect()}
    stored = pipeline.stored_star(store)
    for name, build in pipeline.KPI_QUERIES.items():
        kpi = build(stored)
        assert counts[name] == kpi.count()
        back = spark.read.csv(str(tmp_path / "out" / name), header=True, schema=kpi.schema)
        assert ordered(back) == ordered(kpi)


def test_plans_use_the_intended_operators(spark, small_dir):
    s = Sources(spark, small_dir)
    assert "WindowGroupLimit" in plan_text(s.sales)
    assert "TakeOrderedAndProject" in plan_text(kpis.top_customers(s.fact, s.customers))
    assert "BroadcastHashJoin" in plan_text(kpis.monthly_sales(s.fact))
    landed = spark.read.parquet(f"{small_dir}/ventas.parquet")
    assert "PushedFilters: [IsNotNull(order_id)]" in plan_text(stage_sales(load_raw_table(landed, RAW_SOURCES["ventas"])))


def test_results_do_not_depend_on_partition_count(spark, small_dir):
    s = Sources(spark, small_dir)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = ordered(kpis.category_margin(s.fact, s.products))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = ordered(kpis.category_margin(Sources(spark, small_dir).fact, s.products))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert a == b


def test_unreadable_number_stops_the_rebuild_before_any_table_is_replaced(spark, built):
    sources, store, _ = built
    before = {t: store.location("analytics", t) for t in ("fact_ventas", "dim_cliente")}
    raw_before = store.location("raw", "ventas")
    # A made-up broken quantity on one kept sales line.
    first = sources.sales.select("order_id").orderBy("order_id").first()[0]
    raw = dict(sources.raw_tables)
    raw["ventas"] = raw["ventas"].withColumn(
        "cantidad", F.when(F.trim("order_id") == first, F.lit("12,5")).otherwise(F.col("cantidad"))
    )
    listed = quality.validate_casts(raw["productos"], raw["ventas"]).collect()
    assert [(r["tabla"], r["columna"], r["valor"]) for r in listed] == [("ventas", "cantidad", "12,5")] * len(listed)
    assert listed
    with pytest.raises(pipeline.CastCheckFailed):
        pipeline.rebuild_star(store, raw)
    assert {t: store.location("analytics", t) for t in before} == before
    assert store.location("raw", "ventas") == raw_before
