"""Joins from the fact to a dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercadito.session import written_once

# Largest number of rows a join side may have to be broadcast to every executor.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_bounded(df: DataFrame, bound: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast when a proven upper bound on the rows (such as calendar days) is small."""
    return F.broadcast(df) if bound <= max_rows else df


def with_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate (such as a grand total) to every row.

    The one-row side is broadcast and joined on a constant key, so ``df`` is never
    moved and no task gathers it.
    """
    key = "_scalar_key"
    return df.withColumn(key, F.lit(1)).join(F.broadcast(scalars.withColumn(key, F.lit(1))), key).drop(key)


# A key is heavy if it holds this share of all rows. So there are at most 1,000 heavy keys.
HEAVY_SHARE = 0.001


def join_attributes(rows: DataFrame, attributes: DataFrame, key: str, spread: str) -> DataFrame:
    """Left join of ``rows`` with ``attributes``, one row per key, in which no task gets all rows of a heavy key.

    Heavy keys, NULL and unknown ones among them, take their attributes from a broadcast of at most 1,000 rows. Their
    rows are then spread by the column ``spread`` instead of the key. ``rows`` is read twice, so it should be stored.
    """
    names = [c for c in attributes.columns if c != key]
    least = rows.count() * HEAVY_SHARE
    heavy = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= least).select(key)
    known = attributes.join(F.broadcast(heavy), key, "left_semi").select(key, F.struct(*names).alias("_known"))
    heavy = heavy.join(F.broadcast(known), key, "left").select(F.col(key).alias("_heavy"), "_known", F.lit(True).alias("_is_heavy"))
    marked = rows.join(F.broadcast(heavy), F.col(key).eqNullSafe(F.col("_heavy")), "left")
    light = F.col("_is_heavy").isNull()
    # A second join column, the key's hash on both sides, deals heavy rows to all tasks.
    marked = marked.withColumn("_key", F.when(light, F.col(key)))
    marked = marked.withColumn("_salt", F.when(light, F.xxhash64(key)).otherwise(F.xxhash64(spread)))
    others = attributes.select(F.col(key).alias("_key"), F.xxhash64(key).alias("_salt"), F.struct(*names).alias("_other"))
    joined = marked.join(others, ["_key", "_salt"], "left").withColumn("_found", F.coalesce("_known", "_other"))
    return joined.select(*rows.columns, *[F.col("_found")[c].alias(c) for c in names])


# Rows of attributes, a few hundred bytes each, that every executor can hold.
SMALL_TABLE = 1_000_000


def attach_attributes(rows: DataFrame, attributes: DataFrame, key: str, spread: str) -> DataFrame:
    """Left join of ``rows`` with ``attributes``, one row per key, that moves no row if the attributes are few.

    Otherwise ``rows`` are stored for ``join_attributes``.
    """
    attributes = written_once(attributes, "attributes")
    if attributes.count() <= SMALL_TABLE:
        return rows.join(F.broadcast(attributes), key, "left")
    return join_attributes(written_once(rows, "rows"), attributes, key, spread)
