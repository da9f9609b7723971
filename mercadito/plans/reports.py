"""Report-ready shapes of the KPIs, for charting, plus the before/after cleaning view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercadito.operators.dedupe import keep_first, nulls_last
from mercadito.operators.ranking import top_k
from mercadito.operators.recipe import raw_alias, survivor_order, typed_rows
from mercadito.plans.staging import SALES

BEFORE = "ANTES (raw)"
AFTER = "DESPUÉS (staging)"


def monthly_trend(monthly: DataFrame) -> DataFrame:
    return monthly.select("nombre_mes", "anio", "mes", "ventas_netas", "num_ordenes", "ticket_promedio").orderBy(
        "anio", "mes"
    )


def channel_mix(channels: DataFrame) -> DataFrame:
    return channels.select("canal", "ventas_netas", "num_ordenes").orderBy(
        F.col("ventas_netas").desc_nulls_last(), F.col("canal").asc_nulls_last()
    )


def margin_ranking(margins: DataFrame) -> DataFrame:
    return margins.select("categoria", "ventas_netas", "margen", "margen_pct").orderBy(
        F.col("margen").desc_nulls_last(), F.col("categoria").asc_nulls_last()
    )


def customer_ranking(top: DataFrame) -> DataFrame:
    ordered = top.orderBy(F.col("valor_total").desc_nulls_last(), F.col("customer_id").asc_nulls_last())
    return ordered.select("nombre", "ciudad", "valor_total")


def top_categories(margins: DataFrame, k: int = 5) -> DataFrame:
    return top_k(margins, "margen", k, ["categoria"])


def before_after(raw_sales: DataFrame, n: int = 5) -> DataFrame:
    """The n smallest staged order ids, each as its raw surviving line and its staged values, as text.

    The raw values travel through deduplication beside the staged ones, so the
    "before" row is the very line that survived.
    """
    carried = ["fecha", "cantidad", "precio_unitario"]
    typed = typed_rows(raw_sales, SALES, carry=carried)
    smallest = typed.select(SALES.key).distinct().orderBy(SALES.key).limit(n)
    typed = typed.join(F.broadcast(smallest), SALES.key, "left_semi")  # n rows
    survivors = keep_first(typed, [SALES.key], survivor_order(SALES) + nulls_last([raw_alias(c) for c in carried]))
    staged = SALES.derive(survivors) if SALES.derive else survivors
    first = staged.orderBy("order_id").limit(n)
    before = first.select(
        "order_id",
        F.lit(0).alias("_stage"),
        F.lit(BEFORE).alias("etapa"),
        F.col(raw_alias("fecha")).alias("fecha"),
        F.col(raw_alias("cantidad")).alias("cantidad"),
        F.col(raw_alias("precio_unitario")).alias("precio_unitario"),
        F.lit(None).cast("string").alias("monto_neto"),
    )
    after = first.select(
        "order_id",
        F.lit(1).alias("_stage"),
        F.lit(AFTER).alias("etapa"),
        F.date_format("fecha", "yyyy-MM-dd").alias("fecha"),
        F.col("cantidad").cast("string").alias("cantidad"),
        F.col("precio_unitario").cast("string").alias("precio_unitario"),
        F.col("monto_neto").cast("string").alias("monto_neto"),
    )
    return (
        before.unionByName(after)
        .orderBy("order_id", "_stage")
        .select("etapa", "fecha", "cantidad", "precio_unitario", "monto_neto")
    )
