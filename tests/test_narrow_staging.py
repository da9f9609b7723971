"""Survivors chosen among repeated orders only, and snapshots of staged tables."""

from __future__ import annotations

import shutil
from pathlib import Path

from pyspark.sql import functions as F

from mercadito.functions.money import DISCOUNT
from mercadito.functions.text import is_readable_number
from mercadito.jobs import SNAPSHOT_FOLDER, Sources
from mercadito.plans import quality
from mercadito.plans.staging import stage_sales
from mercadito.session import shared_dir, written_once


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_survivors_equal_staging_also_for_a_heavy_order(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        raw = Sources(spark, folder).raw("ventas")
        # Made up for the test: a third of all lines are versions of one order, exact repeats among them.
        heavy = F.when(F.pmod(F.xxhash64("order_id", "fecha"), F.lit(3)) == 0, F.lit(" O-heavy ")).otherwise(F.col("order_id"))
        lines = quality.with_places(written_once(raw.withColumn("order_id", heavy).unionAll(raw.limit(50)), "lines"))
        lost = quality.superseded_sales(lines)
        kept, staged = quality.surviving_sales(lines, lost), stage_sales(lines.drop(*quality.PLACE))
        assert kept.columns == staged.columns
        assert kept.exceptAll(staged).isEmpty() and staged.exceptAll(kept).isEmpty()
        assert quality.set_aside_sales(lines, lost).count() + kept.count() == lines.count()


def test_unrepeated_orders_are_not_shuffled(spark, small_dir):
    lines = quality.with_places(Sources(spark, small_dir).raw("ventas"))
    plan = plan_text(quality.surviving_sales(lines, quality.superseded_sales(lines)))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan and "Window" not in plan


def test_repeated_orders_are_stored_as_delivered(spark, small_dir):
    folders = lambda: set(Path(shared_dir(spark).removeprefix("file:")).glob("contested-sales-*"))
    lines, before = quality.with_places(Sources(spark, small_dir).raw("ventas")), folders()
    quality.superseded_sales(lines)
    (stored,) = folders() - before
    assert set(spark.read.parquet(str(stored)).columns) == set(lines.columns)


def test_only_lines_with_an_unreadable_number_get_a_row_per_value(spark, small_dir):
    raw = Sources(spark, small_dir).raw_tables
    _, _, below = plan_text(quality.validate_casts(raw["productos"], raw["ventas"])).rpartition("Generate")
    assert "RLIKE(cantidad#" in below


def test_numbers_are_readable_with_and_without_space_around_them(spark):
    texts = {None: True, "": True, " \u00a0": True, "0.5": True, "\u2003-.25\t": True, "10": False, " 10 ": False, "0,5": False, "9.99999": False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.ok for r in rows.select("t", is_readable_number("t", DISCOUNT).alias("ok")).collect()} == texts


def test_snapshot_is_read_until_a_file_changes(spark, small_dir, tmp_path):
    landed, kept = tmp_path / "landed", tmp_path / "kept"
    landed.mkdir()
    Sources(spark, small_dir).raw("clientes").limit(40).write.parquet(str(landed / "clientes.parquet"))
    spark.conf.set(SNAPSHOT_FOLDER, str(kept))
    try:
        first = Sources(spark, str(landed)).customers
        again = Sources(spark, str(landed)).customers
        assert first.inputFiles() == again.inputFiles() and str(kept) in again.inputFiles()[0]
        assert "Window" not in plan_text(again)
        # A copy that was stopped before it was finished is not read.
        (state,) = kept.iterdir()
        shutil.copytree(state, tmp_path / "other" / state.name, ignore=shutil.ignore_patterns("finished"))
        spark.conf.set(SNAPSHOT_FOLDER, str(tmp_path / "other"))
        assert Sources(spark, str(landed)).customers.inputFiles() != again.inputFiles()
        spark.conf.set(SNAPSHOT_FOLDER, str(kept))
        # Made up for the test: one more customer lands.
        new = spark.createDataFrame([(" C-new ", "Ana", "Quito", "Hogar", "2025-01-02")], Sources(spark, small_dir).raw("clientes").schema)
        new.write.mode("append").parquet(str(landed / "clientes.parquet"))
        assert Sources(spark, str(landed)).customers.where("customer_id = 'C-new'").count() == 1
    finally:
        spark.conf.unset(SNAPSHOT_FOLDER)
