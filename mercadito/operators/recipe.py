"""The shared cleaning recipe applied to every raw source.

In order: drop rows without a business key (tested on the raw, untrimmed value),
drop rows whose required date is unreadable, trim text, read numbers strictly and
dates leniently, keep one row per trimmed key, then add derived columns. Filters
come before casts so a discarded row can never fail the job.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from mercadito.functions.text import clean_text, parse_ymd, strict_number
from mercadito.operators.dedupe import keep_first, nulls_last


@dataclass(frozen=True)
class SourceSpec:
    """How one raw source is staged.

    ``columns`` is the raw column order. ``text`` columns are trimmed, ``numbers``
    are read strictly into their type, ``dates`` are read leniently; a column in none
    of them passes through unchanged. ``required_date`` names a date column whose
    unreadable rows are dropped. ``output`` lists the staged columns (defaults to
    ``columns``); ``derive`` adds computed columns after deduplication.
    """

    name: str
    columns: tuple[str, ...]
    key: str
    text: tuple[str, ...] = ()
    numbers: Mapping[str, DataType] = field(default_factory=dict)
    dates: tuple[str, ...] = ()
    required_date: str | None = None
    output: tuple[str, ...] | None = None
    derive: Callable[[DataFrame], DataFrame] | None = None

    @property
    def staged_columns(self) -> tuple[str, ...]:
        return self.output if self.output is not None else self.columns


def raw_alias(column: str) -> str:
    """Name under which a raw column is carried next to the staged values."""
    return f"_raw_{column}"


def typed_rows(raw: DataFrame, spec: SourceSpec, carry: Sequence[str] = ()) -> DataFrame:
    """Kept rows with staged values, before deduplication.

    Each field is trimmed once; dates are parsed from the trimmed text and the key and
    date filters run before any number is read, so a dropped row cannot fail the job.
    ``carry`` names raw columns kept unchanged beside the staged ones (see ``raw_alias``).
    """
    cleaned = set(spec.text) | set(spec.numbers) | set(spec.dates)
    carried = [F.col(c).alias(raw_alias(c)) for c in carry]
    # The key test is on the raw value, so an all-blank key survives as ''.
    trimmed = raw.where(F.col(spec.key).isNotNull()).select(
        *[clean_text(c).alias(c) if c in cleaned else F.col(c) for c in spec.staged_columns], *carried
    )
    extra = [raw_alias(c) for c in carry]
    parsed = trimmed.select(
        *[parse_ymd(c, trim=False).alias(c) if c in spec.dates else F.col(c) for c in spec.staged_columns], *extra
    )
    kept = parsed
    if spec.required_date:
        kept = kept.where(F.col(spec.required_date).isNotNull())
    return kept.select(
        *[
            strict_number(c, spec.numbers[c], f"{spec.name}.{c}", trim=False).alias(c)
            if c in spec.numbers
            else F.col(c)
            for c in spec.staged_columns
        ],
        *extra,
    )


def survivor_order(spec: SourceSpec) -> list:
    """Among rows of one key, the survivor is the least by the other staged columns, NULLs last."""
    return nulls_last([c for c in spec.staged_columns if c != spec.key])


def stage(raw: DataFrame, spec: SourceSpec) -> DataFrame:
    """Apply the cleaning recipe to ``raw`` and return one typed row per key."""
    staged = keep_first(typed_rows(raw, spec), [spec.key], survivor_order(spec))
    return spec.derive(staged) if spec.derive else staged
