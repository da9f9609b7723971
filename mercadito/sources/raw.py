"""Raw sources: every field lands as nullable text, bound by position.

Nothing is trimmed, typed, filtered or deduplicated at this point; the raw layer
keeps the data exactly as delivered so staging can be rerun at any time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from mercadito.plans.staging import CUSTOMER_COLUMNS, PRODUCT_COLUMNS, SALES_COLUMNS


@dataclass(frozen=True)
class RawSource:
    """A raw source: its text columns in file order and any typed load columns after them."""

    name: str
    text_columns: tuple[str, ...]
    load_columns: tuple[tuple[str, str], ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return self.text_columns + tuple(n for n, _ in self.load_columns)


RAW_SOURCES = {
    "productos": RawSource("productos", PRODUCT_COLUMNS),
    "clientes": RawSource("clientes", CUSTOMER_COLUMNS),
    # Sales lines carry the name of the file they came in and its load time.
    "ventas": RawSource("ventas", SALES_COLUMNS, (("archivo", "string"), ("cargado_en", "timestamp"))),
}

_TYPES = {"string": StringType(), "timestamp": TimestampType()}


def raw_schema(source: RawSource, with_load_columns: bool = True) -> StructType:
    """The declared all-text schema of a source (load columns keep their own type)."""
    fields = [StructField(c, StringType(), True) for c in source.text_columns]
    if with_load_columns:
        fields += [StructField(n, _TYPES[t], True) for n, t in source.load_columns]
    return StructType(fields)


def load_raw_csv(spark: SparkSession, path: str, source: RawSource, with_load_columns: bool = False) -> DataFrame:
    """Read UTF-8 CSV files with one header row as all-text columns, bound by position.

    The header is skipped, not matched; a row with the wrong number of fields fails
    the read (FAILFAST). Empty fields read as NULL and surrounding spaces are kept.
    """
    return spark.read.csv(
        path,
        schema=raw_schema(source, with_load_columns),
        header=True,
        enforceSchema=True,
        mode="FAILFAST",
        encoding="UTF-8",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        multiLine=False,
    )


def load_raw_table(df: DataFrame, source: RawSource) -> DataFrame:
    """Bind an already-landed table to a source's columns by position, as text.

    Columns beyond the source's text columns are kept only when they are its load
    columns; the load columns are optional.
    """
    expected = len(source.text_columns)
    optional = len(source.load_columns)
    if len(df.columns) not in (expected, expected + optional):
        raise ValueError(
            f"{source.name}: expected {expected} or {expected + optional} columns, got {len(df.columns)}"
        )
    names = source.columns[: len(df.columns)]
    bound = df.toDF(*names)
    out = [F.col(c).cast("string").alias(c) for c in source.text_columns]
    out += [F.col(n).cast(t).alias(n) for n, t in source.load_columns if n in bound.columns]
    return bound.select(*out)


def read_raw_parquet(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the landed Parquet table ``{folder}/{name}.parquet`` bound to its raw source."""
    return load_raw_table(spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet"), RAW_SOURCES[name])
