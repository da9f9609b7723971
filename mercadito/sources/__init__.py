"""Readers, writers and the layered table store."""

from mercadito.sources.raw import (
    RAW_SOURCES,
    RawSource,
    load_raw_csv,
    load_raw_table,
    raw_schema,
    read_raw_parquet,
)
from mercadito.sources.sinks import read_csv, write_csv
from mercadito.sources.store import Lakehouse, TableSpec

__all__ = [
    "RAW_SOURCES",
    "Lakehouse",
    "RawSource",
    "TableSpec",
    "load_raw_csv",
    "load_raw_table",
    "raw_schema",
    "read_raw_parquet",
    "read_csv",
    "write_csv",
]
