"""Incremental load of the sales fact, one batch of new source files at a time.

Raw sales lines are first landed in one folder per load day, with a log of the files in
each. Later runs read the source only from the last landed day on, and open only the folders of
files that are not loaded yet.

Files are the distinct ``archivo`` values, taken in load order (``cargado_en``, then name). Their lines
are typed and merged into the stored fact with the staging survivor rule (the least row by
staged values wins per order id). Taking a minimum is associative, so the fact after any
sequence of runs equals a full rebuild over the same files, however the files are grouped into runs.

Only the sale dates a run touches are rewritten (see ``merge_survivors``): the
dates of the new lines and the dates where earlier versions of their orders lie.

A run merges the fact first and records its files second. A run stopped before the
record is rerun on the same files, and the merge gives the same fact again:
nothing is loaded twice or lost.

Files can be withdrawn again (see ``withdraw_files``). Their orders get back the versions that the
other loaded files give, and later loads pass over them until ``readmit_files`` names them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercadito.functions.text import clean_text
from mercadito.operators.dedupe import keep_first
from mercadito.operators.joins import broadcast_bounded
from mercadito.operators.recipe import survivor_order, typed_rows
from mercadito.plans.staging import SALES, STAGED_SALES_COLUMNS
from mercadito.plans.star import FACT_SALES, fact_rows
from mercadito.session import written_once
from mercadito.sources.key_index import add_keys, key_partitions
from mercadito.sources.store import Lakehouse, TableSpec

LOADED_FILES = TableSpec("analytics", "archivos_cargados", primary_key=("archivo",), not_null=("archivo",))
WITHDRAWN_FILES = TableSpec("analytics", "archivos_retirados", primary_key=("archivo",), not_null=("archivo",))
SALES_BY_DAY = TableSpec("raw", "ventas_por_dia", partition_by=("dia_carga",), cluster_by=("cargado_en", "archivo"))
LANDED_FILES = TableSpec("raw", "archivos_por_dia", primary_key=("dia_carga", "archivo"))


# -- landing --------------------------------------------------------------------------------


def _with_load_day(raw_sales: DataFrame) -> DataFrame:
    return raw_sales.withColumn("dia_carga", F.to_date("cargado_en"))


def _files_by_day(by_day: DataFrame) -> DataFrame:
    """One row per load day and file: first and last load time, and number of lines."""
    return by_day.groupBy("dia_carga", "archivo").agg(
        F.min("cargado_en").alias("desde"), F.max("cargado_en").alias("cargado_en"), F.count(F.lit(1)).alias("filas")
    )


def land_sales_by_day(store: Lakehouse, raw_sales: DataFrame) -> DataFrame:
    """Store raw sales lines unchanged in one folder per load day; files and lines of each day.

    A read of one ``dia_carga`` opens only its folder. Landing the same lines again replaces them.
    """
    landed = store.write_table(_with_load_day(raw_sales), SALES_BY_DAY)
    files = store.write_table(_files_by_day(landed), LANDED_FILES)
    return files.groupBy("dia_carga").agg(F.count("archivo").alias("archivos"), F.sum("filas").alias("filas"))


def land_new_sales(store: Lakehouse, raw_sales: DataFrame) -> None:
    """Land the lines that arrived since the last landing.

    Load times only go forward, so the source is read from the last landed day on, and its
    row groups of earlier days are skipped. Days whose files are all in the log already aren't written again.
    """
    log = store.read(LANDED_FILES.layer, LANDED_FILES.name) if _exists(store, LANDED_FILES) else None
    last = log.agg(F.max("dia_carga")).first()[0] if log is not None else None
    if last is None:
        land_sales_by_day(store, raw_sales)
        return
    recent = _with_load_day(raw_sales.where(F.col("cargado_en") >= F.lit(last).cast("timestamp")))
    new = _files_by_day(recent).join(log, ["dia_carga", "archivo", "filas"], "left_anti")
    days = [r.dia_carga for r in new.select("dia_carga").distinct().collect()]
    if days:
        arrived = recent.where(F.col("dia_carga").isin(days))
        store.replace_partitions(arrived, SALES_BY_DAY, days)
        logged = log.where(~F.col("dia_carga").isin(days)).unionByName(_files_by_day(arrived))
        store.write_table(logged, LANDED_FILES)


def landed_lines(store: Lakehouse, files: DataFrame) -> DataFrame:
    """The landed lines of some files; only the folders of their load days are opened."""
    log = store.read(LANDED_FILES.layer, LANDED_FILES.name).join(files.select("archivo"), "archivo", "left_semi")
    days = [r.dia_carga for r in log.select("dia_carga").distinct().collect()]
    lines = store.read(SALES_BY_DAY.layer, SALES_BY_DAY.name).where(F.col("dia_carga").isin(days)).drop("dia_carga")
    return lines.join(files.select("archivo"), "archivo", "left_semi")


# -- which files ------------------------------------------------------------------------------


def _exists(store: Lakehouse, spec: TableSpec) -> bool:
    return store.exists(spec.layer, spec.name)


def _without(store: Lakehouse, files: DataFrame, spec: TableSpec, on: list[str]) -> DataFrame:
    """Files that a stored list doesn't hold."""
    return files.join(store.read(spec.layer, spec.name).select(on), on, "left_anti") if _exists(store, spec) else files


def source_files(lines: DataFrame) -> DataFrame:
    """One row per source file with the last load time of its lines, from lines or from the landing log."""
    return lines.groupBy("archivo").agg(F.max("cargado_en").alias("cargado_en"))


def pending_files(store: Lakehouse, limit: int | None = None) -> DataFrame:
    """Landed files neither loaded nor withdrawn, the next ``limit`` of them in load order.

    A loaded file that got further lines since is pending again.
    """
    files = source_files(store.read(LANDED_FILES.layer, LANDED_FILES.name))
    files = _without(store, files, LOADED_FILES, ["archivo", "cargado_en"])
    ordered = _without(store, files, WITHDRAWN_FILES, ["archivo"]).orderBy("cargado_en", "archivo")
    return ordered.limit(limit) if limit else ordered


# -- merging ----------------------------------------------------------------------------------


def _stored_orders(entries: DataFrame) -> DataFrame:
    """The ids of a batch's orders that the index knows. Most orders are new, so these are few and the table needn't move."""
    return broadcast_bounded(entries.select(SALES.key), entries.count())


def _replace_orders(store: Lakehouse, spec: TableSpec, entries: DataFrame, rows: DataFrame, places: list) -> None:
    """Put ``rows`` in the place of the orders in ``entries``, which are what the index has on a batch, in these partitions."""
    key, (column,) = SALES.key, spec.partition_by
    add_keys(store, spec, key, rows.select(key, column).join(entries, [key, column], "left_anti"))
    table = store.read(spec.layer, spec.name).select(*rows.columns)
    kept = table.where(F.col(column).isin(places)).join(_stored_orders(entries), key, "left_anti")
    store.replace_partitions(kept.unionByName(rows.where(F.col(column).isin(places))), spec, places)


def merge_survivors(store: Lakehouse, spec: TableSpec, candidates: DataFrame) -> None:
    """Merge typed sales lines into a stored table partitioned by sale date.

    The partitions it rewrites stay noted with the table until ``Lakehouse.forget_changes``, so that
    aggregates can follow them, also after a stop.

    The lines are first reduced to one survivor per order. The table's index of order ids names the
    partitions that hold earlier versions of those orders; only these, plus the partitions
    of the new survivors, are read, merged and rewritten.
    """
    key, (column,) = SALES.key, spec.partition_by
    order = survivor_order(SALES)
    store.finish_switch(spec)  # of a merge that was stopped
    batch = keep_first(candidates, [key], order).cache()
    try:
        if not _exists(store, spec):
            store.write_table(fact_rows(SALES.derive(batch)), spec)
            return
        new_places = [r[0] for r in batch.select(column).distinct().collect()]
        if not new_places:
            return
        keys = batch.select(key)
        entries = written_once(key_partitions(store, spec, key).join(keys, key, "left_semi"), "entries")
        old_places = [r[0] for r in entries.select(column).distinct().collect()]
        table = store.read(spec.layer, spec.name).where(F.col(column).isin(old_places))
        old = table.select(*SALES.staged_columns).join(_stored_orders(entries), key, "left_semi")
        survivors = written_once(fact_rows(SALES.derive(keep_first(old.unionByName(batch), [key], order))), "survivors")
        _replace_orders(store, spec, entries, survivors, sorted({*old_places, *new_places}))
    finally:
        batch.unpersist()


def load_increment(store: Lakehouse, raw_sales: DataFrame, max_files: int | None = None) -> int:
    """Land what is new and load the next batch of files; returns how many files were loaded."""
    land_new_sales(store, raw_sales)
    return load_landed(store, max_files)


def load_landed(store: Lakehouse, max_files: int | None = None) -> int:
    """Merge the next batch of landed files into the fact; returns how many files were loaded."""
    batch = written_once(pending_files(store, max_files), "files")
    count = batch.count()
    if count:
        merge_survivors(store, FACT_SALES, typed_rows(landed_lines(store, batch), SALES))
        recorded = batch.withColumn("cargado_hasta", F.current_timestamp())
        if _exists(store, LOADED_FILES):
            earlier = store.read(LOADED_FILES.layer, LOADED_FILES.name)
            recorded = earlier.join(batch, "archivo", "left_anti").unionByName(recorded)
        store.write_table(recorded, LOADED_FILES)
    return count


def stored_fact(store: Lakehouse) -> DataFrame:
    return store.read(FACT_SALES.layer, FACT_SALES.name).select(*STAGED_SALES_COLUMNS)


def load_all(store: Lakehouse, raw_sales: DataFrame, files_per_run: int | None = None) -> DataFrame:
    """Land what is new, load it batch by batch until no file is pending, and return the stored fact."""
    land_new_sales(store, raw_sales)
    while load_landed(store, files_per_run):
        pass
    return stored_fact(store)


# -- withdrawing --------------------------------------------------------------------------------


def withdraw_files(store: Lakehouse, files: DataFrame) -> DataFrame:
    """Take files (column ``archivo``) back out of the fact and return it.

    Every order with a line in these files is decided anew among the lines of the other loaded files,
    and disappears if there are none. Only sale dates whose rows change are rewritten. The
    landed lines stay. Names that were withdrawn before or never loaded change nothing, and a withdrawal that was stopped can run again.
    """
    key = SALES.key
    store.finish_switch(FACT_SALES)
    files = written_once(files.select("archivo").distinct(), "files")
    withdrawn = _without(store, files, WITHDRAWN_FILES, ["archivo"])
    if _exists(store, WITHDRAWN_FILES):
        withdrawn = withdrawn.unionByName(store.read(WITHDRAWN_FILES.layer, WITHDRAWN_FILES.name))
    store.write_table(withdrawn, WITHDRAWN_FILES)

    loaded = store.read(LOADED_FILES.layer, LOADED_FILES.name).join(files, "archivo", "left_anti")
    loaded = written_once(loaded, "files")
    keys = written_once(landed_lines(store, files).select(clean_text(key).alias(key)).dropna().distinct(), "orders")
    others = landed_lines(store, loaded)
    of_orders = others.join(keys.withColumnRenamed(key, "_key"), clean_text(others[key]) == F.col("_key"), "left_semi")
    survivors = keep_first(typed_rows(of_orders, SALES), [key], survivor_order(SALES))
    after = written_once(fact_rows(SALES.derive(survivors)), "survivors")

    entries = written_once(key_partitions(store, FACT_SALES, key).join(keys, key, "left_semi"), "entries")
    old_dates = [r[0] for r in entries.select("fecha").distinct().collect()]
    before = stored_fact(store).where(F.col("fecha").isin(old_dates)).join(_stored_orders(entries), key, "left_semi")
    both = before.withColumn("_n", F.lit(1)).unionByName(after.withColumn("_n", F.lit(-1)))
    changed = both.groupBy(*STAGED_SALES_COLUMNS).agg(F.sum("_n").alias("_n")).where("_n != 0")
    days = sorted(r[0] for r in changed.select("fecha").distinct().collect())
    if days:
        _replace_orders(store, FACT_SALES, entries, after, days)
    store.write_table(loaded, LOADED_FILES)
    return stored_fact(store)


def readmit_files(store: Lakehouse, files: DataFrame) -> None:
    """Let the next load take withdrawn files again."""
    if _exists(store, WITHDRAWN_FILES):
        withdrawn = store.read(WITHDRAWN_FILES.layer, WITHDRAWN_FILES.name)
        store.write_table(withdrawn.join(files.select("archivo"), "archivo", "left_anti"), WITHDRAWN_FILES)
