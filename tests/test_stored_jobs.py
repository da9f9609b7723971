"""Loads that stop and go on, views that follow the raw tables, and tables built for reading."""

from __future__ import annotations

import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mercadito import jobs
from mercadito.jobs import Sources
from mercadito.plans import baskets, events, incremental, pipeline, quality
from mercadito.plans.staging import preview_staged_sales, stage_customers, stage_products, stage_sales
from mercadito.sources.raw import RAW_SOURCES, load_raw_csv, raw_schema
from mercadito.sources.sinks import read_csv, write_csv
from mercadito.sources.store import Lakehouse, TableSpec


@pytest.fixture()
def store(spark, tmp_path):
    return Lakehouse(spark, str(tmp_path / "store"), prefix=f"t{uuid.uuid4().hex[:8]}_")


def raw_sales(spark, *lines):
    """Made-up raw lines: order, date, customer, product, quantity, channel, file, load time."""
    rows = [(o, d, c, p, q, "10", "0", canal, f, t) for o, d, c, p, q, canal, f, t in lines]
    table = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_SOURCES["ventas"].columns))
    return table.withColumn("cargado_en", F.to_timestamp("cargado_en")).to(raw_schema(RAW_SOURCES["ventas"]))


FIRST = [("O1", "2025-01-01", "C1", "P1", "5", "Web", "a", "2025-01-02"), ("O2", "2025-01-01", "C2", "P1", "2", "App", "a", "2025-01-02")]
# O1 moves to another day, and O3 joins O2's day.
SECOND = [("O1", "2024-12-31", "C1", "P1", "4", "Web", "b", "2025-01-03"), ("O3", "2025-01-01", "C3", "P2", "1", "App", "b", "2025-01-03")]


def stopping(spark, patch, stop: str, before: bool = False) -> None:
    """Let the session stop at the first statement that holds ``stop``, before or after it has run."""
    run = type(spark).sql

    def stopped(self, text, *args, **kwargs):
        if before and stop in text:
            raise KeyboardInterrupt(stop)
        out = run(self, text, *args, **kwargs)
        if stop in text:
            raise KeyboardInterrupt(stop)
        return out

    patch.setattr(type(spark), "sql", stopped)


@pytest.mark.parametrize("stop", ["'pending_switch' =", "SET LOCATION", "ADD IF NOT EXISTS", "UNSET"])
def test_a_merge_stopped_at_any_statement_loses_nothing(spark, store, monkeypatch, stop):
    incremental.load_all(store, raw_sales(spark, *FIRST))
    both = raw_sales(spark, *FIRST, *SECOND)
    with monkeypatch.context() as patch:
        stopping(spark, patch, stop)
        with pytest.raises(KeyboardInterrupt):
            incremental.load_all(store, both)
    # Before any other run, readers find the day that both versions have, in one of them.
    day = store.read("analytics", "fact_ventas").where("fecha = '2025-01-01'")
    assert sorted(r.order_id for r in day.collect()) in (["O1", "O2"], ["O2", "O3"])
    found = incremental.load_all(store, both)
    assert sorted((r.order_id, str(r.fecha), r.cantidad) for r in found.collect()) == [
        ("O1", "2024-12-31", 4), ("O2", "2025-01-01", 2), ("O3", "2025-01-01", 1)
    ]


@pytest.mark.parametrize("before", [True, False])
@pytest.mark.parametrize("stop", ["SET TBLPROPERTIES", "SET LOCATION", "ADD IF NOT EXISTS", "DROP IF EXISTS", "EXISTS ('key_index')", "EXISTS ('pending_switch')"])
def test_a_replacement_stopped_at_any_statement_leaves_every_table_readable(spark, store, monkeypatch, stop, before):
    by_day, flat = TableSpec("analytics", "por_dia", partition_by=("dia",)), TableSpec("analytics", "plana")
    rows = lambda *values: spark.createDataFrame(list(values), "n int, dia string")
    old, new = rows((1, "a"), (2, "b"), (3, "c")), rows((4, "b"), (5, "c"), (6, "d"))
    store.write_tables([(old, by_day), (old, flat)])
    with monkeypatch.context() as patch:
        stopping(spark, patch, stop, before)
        with pytest.raises(KeyboardInterrupt):
            store.write_tables([(new, by_day), (new, flat)])
    # A day is there in its old or its new version, and the other table is whole.
    days = {r.dia: r.n for r in store.read("analytics", "por_dia").collect()}
    assert days["b"] in (2, 4) and days["c"] in (3, 5) and set(days) <= set("abcd")
    assert sorted(r.n for r in store.read("analytics", "plana").collect()) in ([1, 2, 3], [4, 5, 6])
    for table in store.write_tables([(new, by_day), (new, flat)]):
        assert sorted(map(tuple, table.collect())) == [(4, "b"), (5, "c"), (6, "d")]


def test_properties_stay_the_same_size_and_list_all_changes(spark, store):
    spec, rows = TableSpec("analytics", "por_dia", partition_by=("dia",)), lambda n, dia: spark.createDataFrame([(n, dia)], "n int, dia string")
    store.write_table(rows(0, "d0"), spec)
    sizes = set()
    for n in range(1, 25):
        store.replace_partitions(rows(n, f"d{n % 5}"), spec, [f"d{n % 5}"])
        sizes.add(sum(len(k) + len(v) for k, v in store.declared("analytics", "por_dia").items()))
    assert len(sizes) == 1 and store.changed_partitions(spec) == [f"d{k}" for k in range(5)]
    assert sorted(r.n for r in store.read("analytics", "por_dia").collect()) == [20, 21, 22, 23, 24]
    store.forget_changes(spec)
    assert store.changed_partitions(spec) == []


def test_a_table_may_change_its_columns(spark, store):
    spec = TableSpec("analytics", "plana")
    store.write_table(spark.range(3), spec)
    assert store.write_table(spark.range(2).selectExpr("cast(id as string) id", "id n"), spec).dtypes == [("id", "string"), ("n", "bigint")]


def test_a_ragged_file_leaves_all_raw_tables(spark, store, small_dir, tmp_path):
    s = Sources(spark, small_dir)
    before = {r.tabla: r.filas for r in pipeline.load_raw_sources(store, s.raw_tables).collect()}
    (tmp_path / "ventas.csv").write_text(",".join(RAW_SOURCES["ventas"].text_columns) + "\nO1,2025-01-01\n")
    ragged = {"productos": s.raw("productos").limit(1), "clientes": s.raw("clientes").limit(1)}
    ragged["ventas"] = load_raw_csv(spark, str(tmp_path / "ventas.csv"), RAW_SOURCES["ventas"])
    with pytest.raises(Exception, match="(?i)malformed|column"):
        pipeline.load_raw_sources(store, ragged).collect()
    assert {name: store.read("raw", name).count() for name in before} == before


def test_staging_views_give_the_staged_rows_and_follow_the_raw_tables(spark, store, small_dir, odd_dir):
    stages = {"productos": stage_products, "clientes": stage_customers, "ventas": stage_sales}
    pipeline.load_raw_sources(store, Sources(spark, small_dir).raw_tables)
    pipeline.publish_staging_views(store)
    for folder in (small_dir, odd_dir):
        raw = Sources(spark, folder).raw_tables
        pipeline.load_raw_sources(store, raw)
        for name, stage in stages.items():
            view, staged = store.read("staging", pipeline.STAGED_NAMES[name]), stage(raw[name])
            assert view.schema == staged.schema or view.dtypes == staged.dtypes
            assert view.exceptAll(staged).isEmpty() and staged.exceptAll(view).isEmpty()
    listed = {t.name for t in spark.catalog.listTables(store.database("staging"))}
    assert set(pipeline.STAGED_NAMES.values()) <= listed


def test_lines_of_a_large_table_stay_in_place_when_repeated_orders_are_compared(spark, store):
    lines = quality.with_places(store.write_table(raw_sales(spark, *FIRST, *SECOND), TableSpec("raw", "ventas")))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if every table were too large to guess
    try:
        survivors = quality.surviving_sales(lines, quality.superseded_sales(lines))
        assert sorted((r.order_id, r.cantidad) for r in survivors.collect()) == [("O1", 4), ("O2", 2), ("O3", 1)]
        assert "hashpartitioning" not in survivors._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_events_source(spark, store):
    # Made-up events: a padded type, a repeat that loses, rows without id or time.
    rows = [(1, "2025-01-01 23:59:00", 7, " view　", 2.0, "{}"), (1, "2025-01-02 00:00:00", 7, "view", 1.0, "{}")]
    rows += [(2, "2025-01-01 00:00:00", None, "a", float("nan"), None), (2, "2025-01-01 00:00:00", None, "a", 5.0, None)]
    rows += [(None, "2025-01-01 00:00:00", 1, "a", 1.0, ""), (3, None, 1, "a", 1.0, "")]
    table = spark.createDataFrame(rows, "event_id bigint, ts string, user_id bigint, event_type string, value double, props string")
    table = table.withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    found = sorted((r.event_id, str(r.fecha), r.event_type, r.value) for r in events.add_events_source(store, table).collect())
    assert found == [(1, "2025-01-01", "view", 2.0), (2, "2025-01-01", "a", 5.0)]
    assert store.read("raw", "eventos").count() == 6


def test_landing_by_day(spark, store):
    raw = raw_sales(spark, *FIRST, *FIRST, *SECOND)
    for _ in range(2):
        days = incremental.land_sales_by_day(store, raw).orderBy("dia_carga").collect()
        assert [(str(d.dia_carga), d.archivos, d.filas) for d in days] == [("2025-01-02", 1, 4), ("2025-01-03", 1, 2)]
    landed = store.read("raw", "ventas_por_dia").drop("dia_carga")
    assert landed.exceptAll(raw).isEmpty() and landed.count() == 6


def test_wide_sales_keep_every_sale(spark, small_dir):
    wide, s = jobs.build_sales_wide(spark, small_dir), Sources(spark, small_dir)
    assert wide.count() == s.sales.count()
    assert wide.select(s.sales.columns).exceptAll(s.sales).isEmpty()
    known = wide.where("nombre_cliente is not null").join(s.customers.select("customer_id", F.col("segmento").alias("own")), "customer_id")
    assert known.where(~F.col("segmento").eqNullSafe(F.col("own"))).isEmpty()


def sales(spark, *rows):
    """Made-up staged sales: customer, date, product, quantity, channel."""
    table = spark.createDataFrame(rows, "customer_id string, fecha string, product_id string, cantidad bigint, canal string")
    return table.withColumn("fecha", F.to_date("fecha"))


def test_retention(spark):
    people = spark.createDataFrame([("A", "x"), ("B", "x"), ("C", None)], "customer_id string, segmento string")
    bought = [("A", "2024-12-01"), ("A", "2024-12-09"), ("A", "2025-01-31"), ("B", "2024-12-31"), ("C", "2025-01-01"), ("D", "2025-01-01")]
    bought += [("A", "2025-12-31"), ("C", "2025-11-30"), ("C", "2025-12-01"), ("A", "2026-01-01")]
    found = baskets.customer_retention(sales(spark, *[(c, d, "P", 1, "w") for c, d in bought]), people)
    assert {tuple(r) for r in found.collect()} == {
        (2024, 12, "x", 2, 1, Decimal("50.0")), (2025, 1, "x", 1, 0, Decimal("0.0")),
        (2025, 1, None, 1, 0, Decimal("0.0")), (2025, 11, None, 1, 1, Decimal("100.0")),
    }


def test_basket_quantiles(spark):
    rows = [("A", "2025-01-01", "P", q, "Web") for q in (1, 1, 2, 10, -3, None)] + [("A", "2025-01-01", "P", -1, None)]
    found = {r.canal: tuple(r)[3:] for r in baskets.basket_by_channel(sales(spark, *rows)).collect()}
    assert found["Web"] == (6, Decimal("3.50"), 1, 1, 2, 10, 10, 1, Decimal("16.7"))
    assert found[None] == (1, None, None, None, None, None, None, 1, Decimal("100.0"))


def test_affinity(spark):
    day, rows = "2025-01-01", []
    for customer, products in {"A": "abb", "B": "ab", "C": "ac", "D": "c", "C000000000": "abc"}.items():
        rows += [(customer, day, p, 1, "w") for p in products]
    found = {(r.producto_a, r.producto_b): tuple(r)[2:] for r in baskets.product_affinity(sales(spark, *rows)).collect()}
    assert found == {("a", "b"): (2, 3, 2, 2 * 4 / 6), ("a", "c"): (1, 3, 2, 4 / 6)}


def test_restatement(spark):
    lines = [*FIRST, *SECOND, ("O2", "2025-01-01", "C2", "P1", "2", "App", "c", "2025-01-04")]
    found = {(r.anio, r.mes): tuple(r)[2:] for r in quality.sales_restatement_by_month(raw_sales(spark, *lines)).collect()}
    assert found == {
        (2025, 1): (Decimal(80), Decimal(30), Decimal(-50), 1), (2024, 12): (None, Decimal(40), Decimal(40), 0)
    }


def test_buyers_are_ranked_no_worse_than_by_order_count(spark, medium_dir):
    found = jobs.predict_monthly_buyers(spark, medium_dir).toPandas()
    s = Sources(spark, medium_dir)
    before = s.sales.where("fecha < '2025-12-01'").groupBy("customer_id").count().toPandas().set_index("customer_id")["count"]
    assert len(found) == s.customers.count() and found.probabilidad.between(0, 1).all()

    def ranking(score):
        ranks, n = score.rank(), found.compro.sum()
        return (ranks[found.compro].sum() - n * (n + 1) / 2) / (n * (len(found) - n))

    share = found.compro.mean()
    assert ((found.probabilidad - found.compro) ** 2).mean() < share * (1 - share)
    assert ranking(found.probabilidad) >= ranking(found.customer_id.map(before).fillna(0)) - 0.05


def test_csv_keeps_null_and_empty_text_apart(spark, tmp_path):
    rows = [(None, 1, Decimal("1.50")), ("", 2, None), (" padded ", None, Decimal("-0.10")), ('a "quoted", text', 4, None)]
    table = spark.createDataFrame(rows, "canal string, n bigint, v decimal(38,2)")
    write_csv(table, str(tmp_path / "kpi"))
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "kpi"), table.schema).collect()), key=repr) == sorted(rows, key=repr)


def test_signup_text_of_blanks_only_is_listed(spark):
    raw = spark.createDataFrame([("C1", "a", "b", "c", "  "), ("C2", "a", "b", "c", ""), ("C3", "a", "b", "c", None)], ", ".join(f"{c} string" for c in RAW_SOURCES["clientes"].columns))
    assert [tuple(r) for r in quality.customers_bad_signup(raw).collect()] == [("C1", "  ")]


def test_a_preview_cleans_only_the_lines_it_shows(spark, small_dir):
    s = Sources(spark, small_dir)
    shown = jobs.preview_staged_sales(spark, small_dir)
    assert shown.count() == 20 and shown.exceptAll(s.sales).isEmpty()
    few = raw_sales(spark, *FIRST, *FIRST, *SECOND)
    assert sorted(r.order_id for r in preview_staged_sales(few, 20).collect()) == ["O1", "O2", "O3"]
    assert [r.order_id for r in preview_staged_sales(few.orderBy("order_id"), 1).collect()] == ["O1"]
    assert preview_staged_sales(few.limit(0), 20).count() == 0


def test_orphans_clean_the_sales_once(spark, small_dir, monkeypatch):
    """Sales are cleaned into a narrow table, and few missing values are broadcast to it."""
    scans = []
    read = Sources.raw
    monkeypatch.setattr(Sources, "raw", lambda self, name: scans.append(name) or read(self, name))
    plan = jobs.orphan_sales(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert scans.count("ventas") == 1
    assert "ventas.parquet" not in plan and "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
