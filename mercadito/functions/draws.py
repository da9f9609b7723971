"""Repeatable random draws that do not depend on partitioning.

Each draw is a function of (seed, tag, row id) only: the first 8 hex digits of
md5("seed:tag:id") read as an unsigned 32-bit integer and scaled to [0, 1). The
same inputs give the same rows on any cluster size or partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPAN = float(2**32)


def uniform(seed: int, tag: str, row_id: Column) -> Column:
    """A uniform double in [0, 1)."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(tag), row_id.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(_SPAN)


def integer(seed: int, tag: str, row_id: Column, low: int, high: int) -> Column:
    """A uniform integer in [low, high], both included."""
    return (F.lit(low) + F.floor(uniform(seed, tag, row_id) * (high - low + 1))).cast("bigint")


def choice(seed: int, tag: str, row_id: Column, values: Sequence[str]) -> Column:
    """One of ``values``, each equally likely."""
    pick = F.floor(uniform(seed, tag, row_id) * len(values)).cast("int") + 1
    return F.element_at(F.array(*[F.lit(v) for v in values]), pick)
