"""Keep one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nulls_last(columns: Sequence[str | Column]) -> list[Column]:
    """Ascending order on each column, NULLs after values."""
    return [(F.col(c) if isinstance(c, str) else c).asc_nulls_last() for c in columns]


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep, for every key, the first row in ``order_by``.

    Planned as a shuffle on the keys plus a per-key top-1 (``WindowGroupLimit``
    runs before and after the shuffle, so repeated keys are thinned map-side).
    A total order makes the survivor independent of input order and partitioning.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_keep_rank", rank).where(F.col("_keep_rank") == 1).drop("_keep_rank")
