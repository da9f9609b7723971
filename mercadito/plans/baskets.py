"""What customers buy, together and again: baskets, retention and the chance of a purchase."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercadito.functions.money import MONEY, PCT, round_ratio
from mercadito.operators.joins import with_scalars
from mercadito.plans.kpis import DEFAULT_CALENDAR, Calendar
from mercadito.session import written_once

# Buys for everyone who gives no name, so its sales are no basket of one person.
WALK_IN_CUSTOMER = "C000000000"


def _month(column: str = "fecha") -> Column:
    """Months since year 0, so that the next month is one more."""
    return (F.year(column) * 12 + F.month(column) - 1).cast("bigint")


def _year_and_month(month: str) -> list[Column]:
    return [F.floor(F.col(month) / 12).cast("bigint").alias("anio"), (F.col(month) % 12 + 1).cast("bigint").alias("mes")]


def customer_retention(sales: DataFrame, customers: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Buyers per month and segment, and the share of them who buy again in the next month.

    The calendar's last month has no row, as its next one isn't covered.
    """
    bought = sales.where(calendar.covers()).groupBy("customer_id").agg(F.collect_set(_month()).alias("months"))
    buyers = bought.join(customers.select("customer_id", "segmento"), "customer_id")
    buyers = buyers.select("segmento", "months", F.explode("months").alias("_month"))
    last = F.year(F.lit(calendar.end).cast("date")) * 12 + F.month(F.lit(calendar.end).cast("date")) - 1
    again = F.array_contains("months", F.col("_month") + 1).cast("bigint")
    counts = buyers.where(F.col("_month") < last).groupBy("_month", "segmento")
    counts = counts.agg(F.count(F.lit(1)).alias("compradores"), F.sum(again).alias("recompradores"))
    share = round_ratio("recompradores", "compradores", 1, 100).cast(PCT)
    return counts.select(*_year_and_month("_month"), "segmento", "compradores", "recompradores", share.alias("retencion_pct"))


def basket_by_channel(sales: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Quantity per sales line (mean, exact quantiles, greatest) and returns, per month and channel.

    Lines are first counted per quantity, so a channel of any size is ranked as a short list.
    """
    keys = ["anio", "mes", "canal"]
    lines = sales.where(calendar.covers()).select(_month().alias("_month"), "canal", "cantidad")
    lines = lines.select(*_year_and_month("_month"), "canal", "cantidad")
    counted = lines.groupBy(*keys, "cantidad").agg(F.count(F.lit(1)).alias("n"))
    kept = F.when(F.col("cantidad") >= 0, F.col("cantidad"))
    out = counted.groupBy(*keys).agg(
        F.sum("n").alias("lineas"),
        F.sum(kept * F.col("n")).alias("_sum"),
        F.sum(F.when(kept.isNotNull(), F.col("n"))).alias("_n"),
        F.array_sort(F.collect_list(F.when(kept.isNotNull(), F.struct("cantidad", "n")))).alias("_counts"),
        F.max(kept).alias("cantidad_max"),
        F.coalesce(F.sum(F.when(F.col("cantidad") < 0, F.col("n"))), F.lit(0)).alias("devoluciones"),
    )

    def quantile(percent: int) -> Column:
        """The least quantity that ``percent`` of the lines don't exceed, on whole numbers."""
        start = F.struct(F.lit(0).cast("bigint").alias("seen"), F.lit(None).cast("bigint").alias("found"))

        def step(state: Column, x: Column) -> Column:
            seen = state["seen"] + x["n"]
            found = F.coalesce(state["found"], F.when(seen * 100 >= F.col("_n") * percent, x["cantidad"]))
            return F.struct(seen.alias("seen"), found.alias("found"))

        return F.aggregate("_counts", start, step, lambda s: s["found"])

    return out.select(
        *keys,
        "lineas",
        round_ratio("_sum", "_n", 2).cast(MONEY).alias("cantidad_media"),
        *[quantile(p).alias(f"p{p}") for p in (25, 50, 75, 90)],
        "cantidad_max",
        "devoluciones",
        round_ratio("devoluciones", "lineas", 1, 100).cast(PCT).alias("devoluciones_pct"),
    )


def product_affinity(sales: DataFrame) -> DataFrame:
    """Pairs of products that one customer buys on one day, and how much more often than by chance.

    A basket is the set of products of a customer and day. Baskets of named customers are
    short, and pairs are formed within each basket.
    """
    named = sales.where("customer_id is not null and product_id is not null").where(F.col("customer_id") != WALK_IN_CUSTOMER)
    baskets = named.groupBy("customer_id", "fecha").agg(F.array_sort(F.collect_set("product_id")).alias("products"))
    single = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    # Each product with all that follow it in its sorted basket.
    first = baskets.where(F.size("products") > 1).select("products", F.posexplode("products").alias("at", "producto_a"))
    later = F.slice("products", F.col("at") + 2, F.size("products"))
    pairs = first.select("producto_a", F.explode(later).alias("producto_b")).groupBy("producto_a", "producto_b")
    pairs = pairs.agg(F.count(F.lit(1)).alias("cestas"))
    pairs = pairs.join(single.select(F.col("product").alias("producto_a"), F.col("n").alias("cestas_a")), "producto_a")
    pairs = pairs.join(single.select(F.col("product").alias("producto_b"), F.col("n").alias("cestas_b")), "producto_b")
    all_ = with_scalars(pairs, baskets.agg(F.count(F.lit(1)).alias("_all")))
    lift = F.col("cestas").cast("double") * F.col("_all") / (F.col("cestas_a").cast("double") * F.col("cestas_b"))
    return all_.select("producto_a", "producto_b", "cestas", "cestas_a", "cestas_b", lift.alias("lift"))


def _counts(month: int) -> Column:
    """Aggregate: how often and when a customer bought before ``month``, and whether they bought in it."""
    earlier = F.col("_month") < month
    return F.struct(
        F.count(F.when(earlier, 1)).alias("orders"),
        *[F.count(F.when(earlier & (F.col("_month") >= month - n), 1)).alias(f"last_{n}") for n in (1, 3, 6, 12)],
        F.max(F.when(earlier, F.col("_month"))).alias("latest"),
        F.max(F.col("_month") == month).alias("compro"),
    )


def _customer_counts(sales: DataFrame, customers: DataFrame, months: list[int]) -> DataFrame:
    """The counts of every customer for each of the months, one column ``at_<month>`` each, from one pass over the sales."""
    seen = sales.select("customer_id", _month().alias("_month")).groupBy("customer_id")
    seen = seen.agg(*[_counts(month).alias(f"at_{month}") for month in months])
    return written_once(customers.select("customer_id").join(seen, "customer_id", "left"), "customer-counts")


def _habits(counts: DataFrame, month: int) -> DataFrame:
    """What each customer did before ``month``, and whether they bought in it."""
    at = F.col(f"at_{month}")
    return counts.select(
        "customer_id",
        *[F.log1p(F.coalesce(at[c], F.lit(0)).cast("double")).alias(c) for c in ("orders", "last_1", "last_3", "last_6", "last_12")],
        F.log1p(F.coalesce(month - at["latest"], F.lit(60)).cast("double")).alias("since"),
        F.coalesce(at["compro"], F.lit(False)).alias("compro"),
    )


def predict_monthly_buyers(sales: DataFrame, customers: DataFrame, year: int = 2025, month: int = 12) -> DataFrame:
    """The chance that each customer buys in a month, from sales before it, and whether they did.

    A logistic regression on counts and recency of purchases learns from the month before the
    target. With nobody or everybody buying in that month, all get its share of buyers.
    """
    target = year * 12 + month - 1
    features = VectorAssembler(inputCols=["orders", "last_1", "last_3", "last_6", "last_12", "since"], outputCol="x")
    counts = _customer_counts(sales, customers, [target - 1, target])
    known = features.transform(_habits(counts, target - 1)).select("x", F.col("compro").cast("double").alias("y")).cache()
    asked = features.transform(_habits(counts, target))
    share = known.agg(F.avg("y")).first()[0]
    if share in (None, 0.0, 1.0):
        known.unpersist()
        return asked.select("customer_id", F.lit(share or 0.0).alias("probabilidad"), "compro")
    model = LogisticRegression(featuresCol="x", labelCol="y", regParam=1e-4).fit(known)
    known.unpersist()
    return model.transform(asked).select("customer_id", vector_to_array("probability")[1].alias("probabilidad"), "compro")
