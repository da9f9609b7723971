"""What the columns of the raw sources hold, and one spelling for labels that differ only in writing."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from mercadito.functions.text import DECIMAL_SHAPE, WHITESPACE_CHARS, clean_text, parse_ymd
from mercadito.session import written_once
from mercadito.sources.store import Lakehouse, TableSpec

#: The label columns of every staged table.
LABELS = {
    "ventas": ("canal",),
    "clientes": ("ciudad", "segmento"),
    "productos": ("categoria", "subcategoria", "marca"),
}
TILDE = "\u0303"  # makes an n another letter, not an accented one
SPACES = re.compile(f"[{re.escape(WHITESPACE_CHARS)}]+")


def value_counts(table: DataFrame, columns: list[str]) -> DataFrame:
    """columna, valor and filas: how many rows hold each value, NULL included, counted before rows are moved."""
    cells = table.select(*columns).unpivot([], columns, "columna", "valor")
    return cells.groupBy("columna", "valor").agg(F.count(F.lit(1)).alias("filas"))


def profile_columns(table: DataFrame, name: str) -> DataFrame:
    """One row per text column: NULLs, blanks, distinct values, what can be read as a number or date, top value.

    Every test runs once per distinct value and counts for all its rows. A table without rows gives
    a row of zeros per column.
    """
    columns = [c for c, kind in table.dtypes if kind == "string"]
    none = table.sparkSession.createDataFrame([(c, None, 0) for c in columns], "columna string, valor string, filas bigint")
    value, rows, bare = F.col("valor"), F.col("filas"), clean_text("valor")
    counted = lambda test: F.coalesce(F.sum(F.when(test, rows)), F.lit(0)).cast("bigint")
    top = F.min(F.when(value.isNotNull(), F.struct((-rows).alias("n"), value.alias("v"))))
    return (
        value_counts(table, columns)
        .unionByName(none)
        .groupBy("columna")
        .agg(
            F.sum(rows).alias("filas"),
            counted(value.isNull()).alias("nulos"),
            counted(bare == "").alias("vacios"),
            counted((bare != "") & (bare != value)).alias("con_bordes"),
            F.count(value).alias("distintos"),
            F.max(F.length(value)).cast("bigint").alias("largo_max"),
            counted(bare.rlike(DECIMAL_SHAPE)).alias("numeros"),
            counted(parse_ymd("valor").isNotNull()).alias("fechas"),
            top.alias("top"),
        )
        .select(
            F.lit(name).alias("tabla"),
            *("columna", "filas", "nulos", "vacios", "con_bordes", "distintos", "largo_max", "numeros", "fechas"),
            F.col("top.v").alias("valor_frecuente"),
            F.coalesce(-F.col("top.n"), F.lit(0)).cast("bigint").alias("veces"),
        )
    )


def plain_label(text: str) -> str:
    """A label without accents, capitals and extra spaces. The tilde stays, as ñ is a letter of its own."""
    bare = "".join(c for c in unicodedata.normalize("NFD", text) if c == TILDE or unicodedata.category(c) != "Mn")
    return SPACES.sub(" ", bare.lower())


@F.pandas_udf(StringType())
def plain_labels(texts: pd.Series) -> pd.Series:
    return texts.map(plain_label)


def label_spellings(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Every label value with its rows and ``etiqueta``, the most frequent spelling of the same label.

    Ties go to the least spelling. Only distinct values are compared; NULLs are left out.
    """
    parts = [value_counts(staged[name], list(columns)) for name, columns in LABELS.items()]
    values = parts[0].unionByName(parts[1]).unionByName(parts[2]).where("valor is not null")
    values = written_once(values.withColumn("_label", plain_labels("valor")), "labels")
    best = F.min(F.struct((-F.col("filas")).alias("n"), F.col("valor").alias("v")))
    chosen = values.groupBy("columna", "_label").agg(best["v"].alias("etiqueta"))
    return values.join(chosen, ["columna", "_label"]).select("columna", "valor", "filas", "etiqueta")


def with_one_spelling(table: DataFrame, columns: tuple[str, ...], spellings: DataFrame) -> DataFrame:
    """The table with every label in its chosen spelling; only spellings that change are joined."""
    for column in columns:
        changed = spellings.where((F.col("columna") == column) & (F.col("valor") != F.col("etiqueta")))
        named = changed.select(F.col("valor").alias("_value"), F.col("etiqueta").alias("_new"))
        joined = table.join(named, F.col(column) == F.col("_value"), "left")
        table = joined.select(*[F.coalesce("_new", c).alias(c) if c == column else c for c in table.columns])
    return table


def conform_labels(store: Lakehouse, staged: Mapping[str, DataFrame]) -> DataFrame:
    """Write copies of the staged tables with one spelling per label, and return all spellings.

    The copies are named ``<table>_uniforme`` in the staging layer. Views and star tables stay as they are.
    """
    read = {name: written_once(staged[name], f"staged-{name}") for name in LABELS}  # counted, then copied
    spellings = written_once(label_spellings(read), "spellings")
    copies = [(with_one_spelling(read[n], c, spellings), TableSpec("staging", f"{n}_uniforme")) for n, c in LABELS.items()]
    store.write_tables(copies)
    return spellings
