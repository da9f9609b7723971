"""Top-k selections with a deterministic tie-break."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, measure: str, k: int, tie_break: Sequence[str]) -> DataFrame:
    """The k rows with the largest ``measure`` (NULLs last), ties by ``tie_break`` ascending.

    ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each task keeps
    its own k best rows and only those reach the final merge.
    """
    order = [F.col(measure).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_break]
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], measure: str, k: int, tie_break: Sequence[str], rank_col: str
) -> DataFrame:
    """The k best rows of every group, numbered 1..k in ``rank_col``."""
    order = [F.col(measure).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_break]
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn(rank_col, rank.cast("bigint")).where(F.col(rank_col) <= k)
