"""Joins with heavy keys, and the change of sales by cause, on small made-up rows."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F
from mercadito.operators.joins import join_attributes
from mercadito.plans.cube import sales_change


def test_heavy_keys_are_spread_and_every_row_keeps_its_attributes(spark):
    # A third of the rows each: one customer, no customer, and an unknown one; then a few light customers.
    heavy = F.element_at(F.array(F.lit("C1"), F.lit(None).cast("string"), F.lit("gone")), (F.col("id") % 3 + 1).cast("int"))
    key = F.when(F.col("id") < 5_000, heavy).otherwise(F.concat(F.lit("L"), "id"))
    rows = spark.range(5_100).select(F.col("id").alias("order_id"), key.alias("customer_id"))
    known = spark.createDataFrame([("C1", "Lima", None), ("L5001", "Quito", 3), ("L5002", None, None)], "customer_id string, city string, rank int")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = join_attributes(rows, known, "customer_id", spread="order_id")
        assert joined.columns == ["order_id", "customer_id", "city", "rank"]
        expected = rows.join(known, "customer_id", "left").select(joined.columns)
        assert joined.count() == 5_100 and joined.exceptAll(expected).isEmpty()
        tasks = joined.where("order_id < 5000").groupBy("customer_id", F.spark_partition_id()).count().collect()
        assert max(r["count"] for r in tasks) < 500
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_change_of_sales_by_cause(spark):
    lines = [
        ("P1", "2024-01-31", 10, "100.00"), ("P1", "2024-02-01", 15, "180.00"),  # 50 from units, 30 from the price
        ("P2", "2024-01-05", 1, "7.00"),  # went
        ("P3", "2024-02-05", 2, "9.00"), ("P3", "2024-02-06", None, "5.00"),  # came; a line without a quantity is left out
        ("P4", "2024-02-05", 1, "1.00"),  # not in the catalogue
    ]
    rows = [(p, d, q, Decimal(v)) for p, d, q, v in lines]
    sales = spark.createDataFrame(rows, "product_id string, fecha string, cantidad bigint, monto_neto decimal(18,2)")
    products = spark.createDataFrame([("P1", "A"), ("P2", "A"), ("P3", None)], "product_id string, categoria string")
    found = {(r.anio, r.mes, r.categoria): tuple(map(float, r[3:])) for r in sales_change(sales.withColumn("fecha", F.to_date("fecha")), products).collect()}
    assert found == {
        (2024, 2, "A"): (180.0, 73.0, 50.0, 30.0, 0.0, -7.0),
        (2024, 2, None): (9.0, 9.0, 0.0, 0.0, 9.0, 0.0),
        (2024, 3, "A"): (0.0, -180.0, 0.0, 0.0, 0.0, -180.0),
        (2024, 3, None): (0.0, -9.0, 0.0, 0.0, 0.0, -9.0),
    }
