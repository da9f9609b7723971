"""Warehouse scan cost: bills per account and the saving of the partitioned layout.

Money is computed exactly (bytes x price as a decimal) and rounded once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from mercadito.functions.money import round_ratio

TIB = 1024**4
USD_PER_TIB = 6.25
PARTITIONED_TABLE = "analytics.fact_ventas"
FLAT_TABLE = "analytics.fact_ventas_flat"


def scan_cost(bytes_col, usd_per_tib: float = USD_PER_TIB):
    """bytes / 1024^4 x price, rounded to 6 places, as a double."""
    price = F.lit(Decimal(str(usd_per_tib)))
    billed = F.col(bytes_col).cast(DecimalType(38, 0)) * price
    return round_ratio(billed, F.lit(TIB).cast(DecimalType(38, 0)), 6).cast("double")


def cost_by_user_month(log: DataFrame, usd_per_tib: float = USD_PER_TIB) -> DataFrame:
    """Jobs, bytes billed and cost per account and UTC calendar month."""
    grouped = log.groupBy(
        "usuario",
        F.year("creado_en").cast("bigint").alias("anio"),
        F.month("creado_en").cast("bigint").alias("mes"),
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("consultas"),
        F.coalesce(F.sum("bytes_procesados"), F.lit(0)).cast("bigint").alias("bytes_facturados"),
    )
    return grouped.withColumn("costo_usd", scan_cost("bytes_facturados", usd_per_tib)).orderBy(
        "usuario", "anio", "mes"
    )


def scan_cost_report(
    log: DataFrame,
    usd_per_tib: float = USD_PER_TIB,
    partitioned_table: str = PARTITIONED_TABLE,
    flat_table: str = FLAT_TABLE,
) -> DataFrame:
    """Per labelled query: bytes billed on the partitioned fact (A) and its flat copy (B), costs and saving."""
    done = log.where(
        (F.col("estado") == "DONE")
        & F.col("etiqueta").isNotNull()
        & F.col("tabla").isin(partitioned_table, flat_table)
    )
    bytes_or_zero = F.coalesce(F.col("bytes_procesados"), F.lit(0))
    grouped = done.groupBy("etiqueta").agg(
        F.sum(F.when(F.col("tabla") == partitioned_table, bytes_or_zero).otherwise(0)).cast("bigint").alias("bytes_a"),
        F.sum(F.when(F.col("tabla") == flat_table, bytes_or_zero).otherwise(0)).cast("bigint").alias("bytes_b"),
    )
    difference = (F.col("bytes_b") - F.col("bytes_a")).cast(DecimalType(38, 0))
    saving = round_ratio(difference, F.col("bytes_b").cast(DecimalType(38, 0)), 1, 100)
    return grouped.select(
        "etiqueta",
        "bytes_a",
        "bytes_b",
        scan_cost("bytes_a", usd_per_tib).alias("costo_a_usd"),
        scan_cost("bytes_b", usd_per_tib).alias("costo_b_usd"),
        saving.cast("double").alias("ahorro_pct"),
    ).orderBy("etiqueta")
