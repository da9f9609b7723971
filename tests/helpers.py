"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

RAW_TABLES = ("productos", "clientes", "ventas", "registro_consultas")


def _norm(value):
    if isinstance(value, Decimal):
        return ("num", value.normalize() if value == value else value)
    if isinstance(value, float):
        return ("num", Decimal(repr(value)).normalize())
    if isinstance(value, int) and not isinstance(value, bool):
        return ("num", Decimal(value).normalize())
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value)
    return ("v", value)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same_rows(df: DataFrame, sql: str, folder: str) -> None:
    columns, expected = duckdb_rows(sql, folder)
    assert list(df.columns) == list(columns), (df.columns, columns)
    got = normalise(df.collect())
    want = normalise(expected)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"\n got  {g}\n want {w}"
