"""Synthetic retail sources at any size, as raw text rows.

Rows are built from ``spark.range`` with seeded draws (see ``functions.draws``),
so generation runs in parallel and gives the same rows whatever the partitioning.
Money is drawn in whole cents.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from mercadito.functions.draws import choice, integer

# Product categories and the three subcategories of each.
CATEGORIES = {
    "Tecnología": ("Laptops", "Celulares", "Accesorios"),
    "Hogar": ("Cocina", "Muebles", "Decoración"),
    "Moda": ("Hombre", "Mujer", "Calzado"),
    "Deportes": ("Fitness", "Outdoor", "Ciclismo"),
}
# Product brands.
BRANDS = ("Acme", "Globex", "Initech", "Umbrella", "Stark", "Wayne")
# Customer cities and segments.
CITIES = ("Manta", "Portoviejo", "Guayaquil", "Quito", "Cuenca", "Montecristi")
SEGMENTS = ("Retail", "Mayorista", "Corporativo", "VIP")
# Sales channels.
CHANNELS = ("Online", "Tienda", "App", "Teléfono")
# Discount levels: no discount three times in seven, each other level once in seven.
DISCOUNTS = ("0", "0", "0", "0.05", "0.10", "0.15", "0.30")

DEFAULT_START = "2024-01-01"
DEFAULT_END = "2025-12-31"


def _ids(spark: SparkSession, n: int) -> DataFrame:
    return spark.range(1, n + 1).withColumnRenamed("id", "n")


def gen_products(spark: SparkSession, n: int = 200, seed: int = 42) -> DataFrame:
    """n products: id, name, category with a matching subcategory, brand and a cost of 5 to 800."""
    row = F.col("n")
    subcategories = F.create_map(
        *[x for cat, subs in CATEGORIES.items() for x in (F.lit(cat), F.array(*[F.lit(s) for s in subs]))]
    )
    category = choice(seed, "categoria", row, list(CATEGORIES))
    sub_pick = integer(seed, "subcategoria", row, 1, 3).cast("int")
    cents = integer(seed, "costo", row, 500, 80_000)
    return (
        _ids(spark, n)
        .withColumn("categoria", category)
        .withColumn("subcategoria", F.element_at(F.element_at(subcategories, F.col("categoria")), sub_pick))
        .select(
            F.format_string("P%04d", row).alias("product_id"),
            F.concat_ws(" ", "subcategoria", choice(seed, "marca_nombre", row, BRANDS), row.cast("string")).alias(
                "nombre"
            ),
            "categoria",
            "subcategoria",
            (cents.cast(DecimalType(12, 0)) / 100).cast(DecimalType(10, 2)).cast("string").alias("costo_unitario"),
            choice(seed, "marca", row, BRANDS).alias("marca"),
        )
    )


def gen_customers(spark: SparkSession, n: int = 5000, seed: int = 42, start: str = DEFAULT_START) -> DataFrame:
    """n customers with a city, a segment and a sign-up 0 to 1,095 days before ``start``."""
    row = F.col("n")
    signup = F.date_sub(F.lit(start).cast("date"), integer(seed, "registro", row, 0, 1095).cast("int"))
    return _ids(spark, n).select(
        F.format_string("C%05d", row).alias("customer_id"),
        F.concat(F.lit("Cliente "), row.cast("string")).alias("nombre"),
        choice(seed, "ciudad", row, CITIES).alias("ciudad"),
        choice(seed, "segmento", row, SEGMENTS).alias("segmento"),
        F.date_format(signup, "yyyy-MM-dd").alias("fecha_registro"),
    )


def _numbered(df: DataFrame, key: str) -> DataFrame:
    """Generated ids carry their row number after the letter prefix."""
    return df.withColumn("_n", F.regexp_extract(key, "[0-9]+$", 0).cast("bigint"))


def gen_sales(
    products: DataFrame,
    customers: DataFrame,
    n: int = 300_000,
    seed: int = 42,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> DataFrame:
    """n sales referencing generated products and customers, priced at 1.2 to 2.5 x the product's cost.

    Products and customers are picked by their generated row number, then joined
    to read the id and cost, so every sale references an existing row.
    """
    spark = products.sparkSession
    n_products = products.count()
    n_customers = customers.count()
    days = (date.fromisoformat(end) - date.fromisoformat(start)).days + 1
    row = F.col("n")
    lines = _ids(spark, n).select(
        row,
        F.date_add(F.lit(start).cast("date"), integer(seed, "fecha", row, 0, days - 1).cast("int")).alias("_fecha"),
        integer(seed, "producto", row, 1, n_products).alias("_p"),
        integer(seed, "cliente", row, 1, n_customers).alias("_c"),
        integer(seed, "cantidad", row, 1, 10).alias("_qty"),
        integer(seed, "factor", row, 1200, 2500).alias("_factor_milli"),
        choice(seed, "descuento", row, DISCOUNTS).alias("descuento"),
        choice(seed, "canal", row, CHANNELS).alias("canal"),
    )
    prods = _numbered(products, "product_id").select(
        F.col("_n").alias("_p"), "product_id", F.col("costo_unitario").cast(DecimalType(10, 2)).alias("_cost")
    )
    custs = _numbered(customers, "customer_id").select(F.col("_n").alias("_c"), "customer_id")
    joined = lines.join(prods, "_p").join(custs, "_c")
    factor = F.col("_factor_milli").cast(DecimalType(5, 0)) / 1000
    price = F.round(F.col("_cost") * factor.cast(DecimalType(5, 3)), 2).cast(DecimalType(12, 2))
    return joined.select(
        F.format_string("O%07d", row).alias("order_id"),
        F.date_format("_fecha", "yyyy-MM-dd").alias("fecha"),
        "customer_id",
        "product_id",
        F.col("_qty").cast("string").alias("cantidad"),
        price.cast("string").alias("precio_unitario"),
        "descuento",
        "canal",
    )


__all__ = ["gen_customers", "gen_products", "gen_sales"]
