"""Estimates and models over the star: approximate counts and quantiles, customer
segmentation by recency/frequency/value, and a per-channel sales forecast.

All of them aggregate the fact to a small, mergeable summary first (a sketch per
month or channel, one row per customer, one row per channel-month) so no single
task ever holds an unbounded group.
"""

from __future__ import annotations

import warnings

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercadito.functions.money import MONEY
from mercadito.operators.joins import with_scalars
from mercadito.plans.kpis import DEFAULT_CALENDAR, Calendar

# Relative standard deviation of the distinct-count sketch; 1% keeps estimates well
# inside a 5% error bound.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/accuracy of the group's size.
QUANTILE_ACCURACY = 100_000


def approx_active_customers_monthly(fact: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Estimated distinct buying customers per calendar month (HyperLogLog++ sketches, merged per month)."""
    on_calendar = fact.where(calendar.covers())
    return (
        on_calendar.groupBy(
            F.year("fecha").cast("bigint").alias("anio"), F.month("fecha").cast("bigint").alias("mes")
        )
        .agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("clientes_aprox"))
        .orderBy("anio", "mes")
    )


def approx_ticket_quantiles_by_channel(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated median, 90th and 99th percentile of net sale value per channel."""
    quantiles = F.percentile_approx(F.col("monto_neto"), [0.5, 0.9, 0.99], accuracy)
    return (
        fact.where(F.col("monto_neto").isNotNull())
        .groupBy("canal")
        .agg(quantiles.alias("_q"))
        .select(
            "canal",
            F.col("_q")[0].cast("double").alias("p50"),
            F.col("_q")[1].cast("double").alias("p90"),
            F.col("_q")[2].cast("double").alias("p99"),
        )
        .orderBy(F.col("canal").asc_nulls_last())
    )


def customer_rfm(fact: DataFrame, customers: DataFrame, as_of: str | None = None) -> DataFrame:
    """Recency (days since last purchase), frequency (orders) and value (net sales) per known customer.

    ``as_of`` defaults to the day after the last sale in the fact.
    """
    per_customer = fact.groupBy("customer_id").agg(
        F.max("fecha").alias("_last"),
        F.count(F.lit(1)).cast("bigint").alias("frecuencia"),
        F.coalesce(F.sum("monto_neto"), F.lit(0)).cast(MONEY).alias("valor_total"),
    )
    if as_of:
        reference = F.lit(as_of).cast("date")
    else:
        per_customer = with_scalars(per_customer, fact.agg(F.date_add(F.max("fecha"), 1).alias("_as_of")))
        reference = F.col("_as_of")
    joined = per_customer.join(customers.select("customer_id", "segmento"), "customer_id", "inner")
    return joined.select(
        "customer_id",
        "segmento",
        F.datediff(reference, F.col("_last")).cast("bigint").alias("recencia_dias"),
        "frecuencia",
        "valor_total",
    )


def customer_rfm_clusters(
    fact: DataFrame, customers: DataFrame, k: int = 4, seed: int = 42, max_iter: int = 200, as_of: str | None = None
) -> DataFrame:
    """Cluster known customers by recency, frequency and value with k-means.

    Features are log-scaled (frequency and value are heavy-tailed) and standardised;
    Lloyd iterations run distributed in Spark ML until the centres move less than
    the tolerance. Clusters are renumbered by mean value, 0 = highest.
    """
    # One row per customer, read by the scaler, every iteration, the means and the result.
    rfm = customer_rfm(fact, customers, as_of).persist()
    features = rfm.select(
        "*",
        F.log1p(F.col("recencia_dias").cast("double")).alias("_r"),
        F.log1p(F.col("frecuencia").cast("double")).alias("_f"),
        F.log1p(F.greatest(F.col("valor_total").cast("double"), F.lit(0.0))).alias("_m"),
    )
    assembled = VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw_features").transform(features)
    scaler = StandardScaler(inputCol="_raw_features", outputCol="_features", withMean=True, withStd=True)
    scaled = scaler.fit(assembled).transform(assembled)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_features", predictionCol="_cluster").fit(scaled)
    if model.summary.numIter >= max_iter:
        warnings.warn(f"k-means had not converged after {max_iter} iterations", stacklevel=2)
    assigned = model.transform(scaled)
    means = assigned.groupBy("_cluster").agg(F.avg(F.col("valor_total").cast("double")).alias("_mean_value"))
    ranked = means.withColumn(
        "cluster", (F.row_number().over(Window.orderBy(F.col("_mean_value").desc(), "_cluster")) - 1).cast("int")
    )
    return assigned.join(F.broadcast(ranked.select("_cluster", "cluster")), "_cluster").select(
        "customer_id", "segmento", "recencia_dias", "frecuencia", "valor_total", "cluster"
    )


def monthly_channel_history(fact: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Net sales per channel and calendar month, with a running month index."""
    on_calendar = fact.where(calendar.covers())
    monthly = on_calendar.groupBy(
        "canal", F.year("fecha").cast("bigint").alias("anio"), F.month("fecha").cast("bigint").alias("mes")
    ).agg(F.sum("monto_neto").alias("ventas_netas"))
    return monthly.withColumn("t", (F.col("anio") * 12 + F.col("mes") - 1).cast("bigint"))


def monthly_sales_forecast(fact: DataFrame, horizon: int = 3, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Forecast net sales of every channel for the ``horizon`` months after the whole history ends.

    A channel's history runs from its first month to the last month of any channel; months
    without sales count as 0. The forecast is a least-squares line over it
    (``regr_slope``/``regr_intercept``, an ordinary aggregation per channel), but not below 0;
    with a history of fewer than three months it is their mean.
    """
    history = monthly_channel_history(fact, calendar).where(F.col("ventas_netas").isNotNull())
    spans = with_scalars(history.groupBy("canal").agg(F.min("t").alias("_first")), history.agg(F.max("t").alias("_last")))
    months = spans.select("canal", "_last", F.explode(F.sequence("_first", "_last")).alias("t"))
    sold = history.select(F.col("canal").alias("_canal"), F.col("t").alias("_t"), "ventas_netas")
    same = F.col("canal").eqNullSafe(F.col("_canal")) & (F.col("t") == F.col("_t"))
    y = F.coalesce("ventas_netas", F.lit(0)).cast("double")
    x = (F.col("t") - F.col("_last")).cast("double")
    fits = months.join(sold, same, "left").groupBy("canal", "_last").agg(
        F.regr_slope(y, x).alias("_slope"),
        F.regr_intercept(y, x).alias("_level"),
        F.avg(y).alias("_mean"),
        F.count(F.lit(1)).alias("meses_historia"),
    )
    ahead = fits.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("paso"))
    line = F.greatest(F.col("_level") + F.col("_slope") * F.col("paso"), F.lit(0.0))
    forecast = F.when(F.col("meses_historia") < 3, F.col("_mean")).otherwise(line)
    month = F.col("_last") + F.col("paso")
    return ahead.select(
        "canal",
        F.floor(month / 12).cast("bigint").alias("anio"),
        (month % 12 + 1).cast("bigint").alias("mes"),
        F.col("paso").cast("int").alias("paso"),
        F.round(forecast, 2).cast(MONEY).alias("ventas_previstas"),
        F.col("meses_historia").cast("bigint").alias("meses_historia"),
    ).orderBy(F.col("canal").asc_nulls_last(), "paso")
