"""KPIs over the star.

Every KPI that needs a dimension first aggregates the fact to one row per
dimension key (per day, per customer, per product), then joins that small result
to the dimension and aggregates again. The partial aggregation runs map-side, so a
key holding a large share of the sales (the walk-in customer, a best-selling
product) is combined inside each task and never reaches a join as a hot key.
Inner joins leave out sales whose key is missing from the dimension; KPIs that
read the fact alone keep them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from mercadito.functions.money import MONEY, money_total, round_ratio
from mercadito.operators.joins import broadcast_bounded, with_scalars
from mercadito.operators.ranking import top_k, top_k_per_group
from mercadito.plans.star import DEFAULT_END, DEFAULT_START, calendar_days, dim_date


@dataclass(frozen=True)
class Calendar:
    """The date dimension's range; its size is known before any data is read."""

    start: str = DEFAULT_START
    end: str = DEFAULT_END

    @property
    def days(self) -> int:
        return calendar_days(self.start, self.end)

    def frame(self, spark: SparkSession) -> DataFrame:
        return dim_date(spark, self.start, self.end)

    def covers(self, column: str = "fecha") -> Column:
        """Predicate for sales on the calendar; on a date-partitioned fact it prunes partitions."""
        return F.col(column).between(F.lit(self.start).cast("date"), F.lit(self.end).cast("date"))


DEFAULT_CALENDAR = Calendar()


def _rounded(total: str) -> Column:
    return F.round(F.col(total), 2).cast(MONEY)


def _sales_partials(fact: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Orders, net sum and non-NULL net count per key: the mergeable parts of the sales KPIs."""
    return fact.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_orders"),
        F.sum("monto_neto").alias("_net"),
        F.count("monto_neto").alias("_net_n"),
    )


def _merge_sales(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("_orders").alias("_orders"), F.sum("_net").alias("_net"), F.sum("_net_n").alias("_net_n")
    )


def _sales_measures(df: DataFrame, keys: Sequence[str], with_ticket: bool = True) -> DataFrame:
    out = [*keys, F.col("_orders").cast("bigint").alias("num_ordenes"), _rounded("_net").alias("ventas_netas")]
    if with_ticket:
        out.append(round_ratio(F.col("_net"), F.col("_net_n"), 2).cast(MONEY).alias("ticket_promedio"))
    return df.select(*out)


def _on_calendar(fact: DataFrame, calendar: Calendar, keys: Sequence[str] = ()) -> DataFrame:
    """Per-day (and per extra key) partials for sales on the calendar, with the calendar's columns."""
    spark = fact.sparkSession
    daily = _sales_partials(fact.where(calendar.covers()), ["fecha", *keys])
    return daily.join(broadcast_bounded(calendar.frame(spark), calendar.days), "fecha", "inner")


# -- calendar KPIs -----------------------------------------------------------------


def monthly_sales(fact: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Orders, net sales and average ticket per calendar month with sales."""
    keys = ["anio", "mes", "nombre_mes"]
    merged = _merge_sales(_on_calendar(fact, calendar), keys)
    return _sales_measures(merged, keys).orderBy("anio", "mes")


def sales_partials(fact: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mergeable per-key parts of the sales KPIs: ``_orders``, ``_net`` and ``_net_n``."""
    return _sales_partials(fact, keys)


def monthly_sales_from_partials(partials: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """The monthly sales KPI from partials keyed by ``fecha`` (and possibly finer keys)."""
    keys = ["anio", "mes", "nombre_mes"]
    days = broadcast_bounded(calendar.frame(partials.sparkSession), calendar.days)
    on_calendar = partials.where(calendar.covers()).join(days, "fecha", "inner")
    return _sales_measures(_merge_sales(on_calendar, keys), keys).orderBy("anio", "mes")


def quarterly_sales(fact: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Orders, net sales and average ticket per calendar quarter with sales."""
    keys = ["anio", "trimestre"]
    merged = _merge_sales(_on_calendar(fact, calendar), keys)
    return _sales_measures(merged, keys).orderBy("anio", "trimestre")


def weekday_sales(fact: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Orders, net sales and average ticket per weekday name, Monday first."""
    joined = _on_calendar(fact, calendar).withColumn("_dow", (F.dayofweek("fecha") + 5) % 7)
    merged = joined.groupBy("dia_semana").agg(
        F.min("_dow").alias("_dow"),
        F.sum("_orders").alias("_orders"),
        F.sum("_net").alias("_net"),
        F.sum("_net_n").alias("_net_n"),
    )
    return _sales_measures(merged.orderBy("_dow"), ["dia_semana"])


def channel_monthly(fact: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Orders and net sales per month and channel, on the calendar."""
    keys = ["anio", "mes", "canal"]
    merged = _merge_sales(_on_calendar(fact, calendar, ["canal"]), keys)
    return _sales_measures(merged, keys, with_ticket=False).orderBy("anio", "mes", F.col("canal").asc_nulls_last())


def daily_sales(fact: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Orders and net sales for every calendar day, 0 and 0.00 on days without sales."""
    spark = fact.sparkSession
    daily = _sales_partials(fact.where(calendar.covers()), ["fecha"])
    days = calendar.frame(spark).select("fecha")
    joined = days.join(broadcast_bounded(daily, calendar.days), "fecha", "left")
    return joined.select(
        "fecha",
        F.coalesce(F.col("_orders"), F.lit(0)).cast("bigint").alias("num_ordenes"),
        F.round(F.coalesce(F.col("_net"), F.lit(0)), 2).cast(MONEY).alias("ventas_netas"),
    ).orderBy("fecha")


def ytd_running_sales(monthly: DataFrame) -> DataFrame:
    """Monthly net sales with the running total within each year."""
    running = Window.partitionBy("anio").orderBy("mes").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "anio", "mes", "ventas_netas", F.sum("ventas_netas").over(running).cast(MONEY).alias("acumulado_anio")
    ).orderBy("anio", "mes")


def monthly_growth(monthly: DataFrame) -> DataFrame:
    """Month-over-month change in net sales against the immediately preceding calendar month."""
    current = monthly.select("anio", "mes", "ventas_netas")
    previous = monthly.select(
        F.when(F.col("mes") == 12, F.col("anio") + 1).otherwise(F.col("anio")).alias("anio"),
        F.when(F.col("mes") == 12, F.lit(1)).otherwise(F.col("mes") + 1).cast("bigint").alias("mes"),
        F.col("ventas_netas").alias("ventas_mes_anterior"),
    )
    joined = current.join(previous, ["anio", "mes"], "left")
    growth = round_ratio(F.col("ventas_netas") - F.col("ventas_mes_anterior"), F.col("ventas_mes_anterior"), 1, 100)
    return joined.select(
        "anio", "mes", "ventas_netas", "ventas_mes_anterior", growth.alias("crecimiento_pct")
    ).orderBy("anio", "mes")


# -- fact-only KPIs ------------------------------------------------------------------


def channel_sales(fact: DataFrame) -> DataFrame:
    """Orders, net sales and average ticket per channel over every sale."""
    merged = _sales_partials(fact, ["canal"])
    return _sales_measures(merged, ["canal"]).orderBy(
        F.col("ventas_netas").desc_nulls_last(), F.col("canal").asc_nulls_last()
    )


def channel_share(fact: DataFrame) -> DataFrame:
    """Each channel's share of the fact's total net sales, in percent."""
    per_channel = fact.groupBy("canal").agg(F.sum("monto_neto").alias("_net"))
    joined = with_scalars(per_channel, per_channel.agg(F.sum("_net").alias("_total")))
    return joined.select(
        "canal",
        _rounded("_net").alias("ventas_netas"),
        round_ratio(F.col("_net"), F.col("_total"), 1, 100).alias("participacion_pct"),
    ).orderBy(F.col("ventas_netas").desc_nulls_last(), F.col("canal").asc_nulls_last())


def discount_levels(fact: DataFrame) -> DataFrame:
    """Orders, gross, net and discount given per discount level."""
    both = F.col("monto_bruto").isNotNull() & F.col("monto_neto").isNotNull()
    given = F.when(both, F.col("monto_bruto") - F.col("monto_neto"))
    return (
        fact.groupBy("descuento")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("num_ordenes"),
            money_total("monto_bruto").alias("ventas_brutas"),
            money_total("monto_neto").alias("ventas_netas"),
            money_total(given).alias("descuento_total"),
        )
        .orderBy(F.col("descuento").asc_nulls_last())
    )


def customer_summary(fact: DataFrame) -> DataFrame:
    """Orders, net value and first and last purchase per customer id in the fact."""
    return fact.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("num_ordenes"),
        money_total("monto_neto").alias("ventas_netas"),
        F.min("fecha").alias("primera_compra"),
        F.max("fecha").alias("ultima_compra"),
    )


# -- customer KPIs -------------------------------------------------------------------


def _per_customer(fact: DataFrame, customers: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sales partials per customer (and extra keys), joined to the customer dimension."""
    partials = _sales_partials(fact, ["customer_id", *keys])
    return partials.join(customers, "customer_id", "inner")


def segment_sales(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct buyers and net sales per customer segment."""
    joined = _per_customer(fact, customers)
    return (
        joined.groupBy("segmento")
        .agg(F.count(F.lit(1)).cast("bigint").alias("clientes_activos"), money_total("_net").alias("ventas_netas"))
        .orderBy(F.col("ventas_netas").desc_nulls_last(), F.col("segmento").asc_nulls_last())
    )


def city_sales(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct buyers, orders and net sales per customer city."""
    joined = _per_customer(fact, customers)
    return (
        joined.groupBy("ciudad")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("clientes_activos"),
            F.sum("_orders").cast("bigint").alias("num_ordenes"),
            money_total("_net").alias("ventas_netas"),
        )
        .orderBy(F.col("ventas_netas").desc_nulls_last(), F.col("ciudad").asc_nulls_last())
    )


def segment_channel(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders and net sales per (segment, channel) pair."""
    joined = _per_customer(fact, customers, ["canal"])
    return (
        joined.groupBy("segmento", "canal")
        .agg(F.sum("_orders").cast("bigint").alias("num_ordenes"), money_total("_net").alias("ventas_netas"))
        .orderBy(F.col("segmento").asc_nulls_last(), F.col("canal").asc_nulls_last())
    )


def signup_cohorts(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct buyers and net sales per sign-up year and sale year."""
    by_year = fact.withColumn("anio_venta", F.year("fecha").cast("bigint"))
    joined = _per_customer(by_year, customers, ["anio_venta"])
    return (
        joined.withColumn("anio_registro", F.year("fecha_registro").cast("bigint"))
        .groupBy("anio_registro", "anio_venta")
        .agg(F.count(F.lit(1)).cast("bigint").alias("clientes_activos"), money_total("_net").alias("ventas_netas"))
        .orderBy(F.col("anio_registro").asc_nulls_last(), "anio_venta")
    )


def top_customers(fact: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The k known customers with the highest net sales, ties by customer_id."""
    joined = _per_customer(fact, customers).select(
        "customer_id", "nombre", "ciudad", "segmento", _rounded("_net").alias("valor_total")
    )
    return top_k(joined, "valor_total", k, ["customer_id"])


def inactive_customers(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers of the dimension that appear in no sale."""
    buyers = fact.select("customer_id").distinct()
    return customers.join(buyers, "customer_id", "left_anti")


# -- product KPIs --------------------------------------------------------------------


def _per_product(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per-product sums joined to the product dimension, with the product's cost terms.

    A line's margin is monto_neto - cantidad x costo_unitario and counts only when all
    three are present; with one cost per product that sum is
    sum(net where qty present) - costo x sum(qty where net present).
    """
    both = F.col("monto_neto").isNotNull() & F.col("cantidad").isNotNull()
    partials = fact.groupBy("product_id").agg(
        F.sum("monto_neto").alias("_net"),
        F.sum("cantidad").alias("_qty"),
        F.sum(F.when(both, F.col("monto_neto"))).alias("_net_both"),
        F.sum(F.when(both, F.col("cantidad"))).alias("_qty_both"),
    )
    cost = F.col("costo_unitario")
    joined = partials.join(products, "product_id", "inner")
    return joined.withColumns(
        {
            "_cost": F.col("_qty").cast(DecimalType(20, 0)) * cost,
            "_margin": F.col("_net_both") - F.col("_qty_both").cast(DecimalType(20, 0)) * cost,
        }
    )


def margin_by(fact: DataFrame, products: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Net sales, cost, margin and margin percentage per product attribute(s)."""
    grouped = _per_product(fact, products).groupBy(*keys).agg(
        F.sum("_net").alias("_net"), F.sum("_cost").alias("_cost"), F.sum("_margin").alias("_margin")
    )
    return grouped.select(
        *keys,
        _rounded("_net").alias("ventas_netas"),
        _rounded("_cost").alias("costo_total"),
        _rounded("_margin").alias("margen"),
        round_ratio(F.col("_margin"), F.col("_net"), 1, 100).alias("margen_pct"),
    ).orderBy(F.col("margen").desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in keys])


def category_margin(fact: DataFrame, products: DataFrame) -> DataFrame:
    return margin_by(fact, products, ["categoria"])


def brand_margin(fact: DataFrame, products: DataFrame) -> DataFrame:
    return margin_by(fact, products, ["marca"])


def subcategory_margin(fact: DataFrame, products: DataFrame) -> DataFrame:
    return margin_by(fact, products, ["categoria", "subcategoria"])


def _product_sales(fact: DataFrame, products: DataFrame) -> DataFrame:
    partials = fact.groupBy("product_id").agg(F.sum("cantidad").alias("_qty"), F.sum("monto_neto").alias("_net"))
    return partials.join(products, "product_id", "inner")


def top_products(fact: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The k known products with the highest net sales, with units sold."""
    ranked = _product_sales(fact, products).select(
        "product_id",
        "nombre",
        "categoria",
        F.col("_qty").cast("bigint").alias("unidades"),
        _rounded("_net").alias("ventas_netas"),
    )
    return top_k(ranked, "ventas_netas", k, ["product_id"])


def top_products_per_category(fact: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """The k best-selling products of every category, ranked 1..k."""
    per_product = _product_sales(fact, products).select(
        "categoria", "product_id", _rounded("_net").alias("ventas_netas")
    )
    ranked = top_k_per_group(per_product, ["categoria"], "ventas_netas", k, ["product_id"], "posicion")
    return ranked.select("categoria", "posicion", "product_id", "ventas_netas").orderBy(
        F.col("categoria").asc_nulls_last(), "posicion"
    )


def products_never_sold(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Products of the dimension that appear in no sale."""
    sold = fact.select("product_id").distinct()
    return products.join(sold, "product_id", "left_anti").select("product_id", "nombre", "categoria", "costo_unitario")


def loss_sales_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Sales sold below cost and the money lost on them, per category.

    Whether a line is below cost depends on the line, so lines are joined as they are and
    added up per category in each task.
    """
    joined = fact.select("product_id", "cantidad", "monto_neto").join(products.select("product_id", "categoria", "costo_unitario"), "product_id", "inner")
    line_cost = F.col("cantidad").cast(DecimalType(19, 0)) * F.col("costo_unitario")
    below = (
        F.col("monto_neto").isNotNull()
        & F.col("cantidad").isNotNull()
        & F.col("costo_unitario").isNotNull()
        & (F.col("monto_neto") < line_cost)
    )
    loss = F.when(below, line_cost - F.col("monto_neto"))
    return (
        joined.groupBy("categoria")
        .agg(
            F.count(F.when(below, 1)).cast("bigint").alias("ventas_bajo_costo"),
            F.round(F.coalesce(F.sum(loss), F.lit(0)), 2).cast(MONEY).alias("perdida"),
        )
        .orderBy(F.col("perdida").desc_nulls_last(), F.col("categoria").asc_nulls_last())
    )


def returns_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Return lines (negative quantity), units and money returned per category."""
    returns = fact.where(F.col("cantidad") < 0)
    partials = returns.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("cantidad").alias("_qty"), F.sum("monto_neto").alias("_net")
    )
    joined = partials.join(products.select("product_id", "categoria"), "product_id", "inner")
    return (
        joined.groupBy("categoria")
        .agg(
            F.sum("_n").cast("bigint").alias("devoluciones"),
            (-F.sum("_qty")).cast("bigint").alias("unidades_devueltas"),
            money_total("_net").alias("monto_devuelto"),
        )
        .orderBy(F.col("devoluciones").desc(), F.col("categoria").asc_nulls_last())
    )


def channel_sales_in_range(fact: DataFrame, start: str = "2025-01-01", end: str = "2025-03-31") -> DataFrame:
    """Net sales per channel between two dates, both included, with no calendar join."""
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    return (
        fact.where(F.col("fecha").between(lo, hi))
        .groupBy("canal")
        .agg(money_total("monto_neto").alias("ventas"))
        .orderBy(F.col("ventas").desc_nulls_last(), F.col("canal").asc_nulls_last())
    )
