"""Staging: clean, type and deduplicate the three raw sources.

Staged tables are lazy DataFrames over the raw tables (the equivalent of views):
they see new raw data at once and store nothing.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from mercadito.functions.money import DISCOUNT, PRICE, gross_amount, net_amount
from mercadito.functions.text import clean_text, parse_ymd
from mercadito.operators.recipe import SourceSpec, stage

PRODUCT_COLUMNS = ("product_id", "nombre", "categoria", "subcategoria", "costo_unitario", "marca")
CUSTOMER_COLUMNS = ("customer_id", "nombre", "ciudad", "segmento", "fecha_registro")
SALES_COLUMNS = (
    "order_id",
    "fecha",
    "customer_id",
    "product_id",
    "cantidad",
    "precio_unitario",
    "descuento",
    "canal",
)
# Load metadata carried by the raw sales table: source file name and its load time.
SALES_LOAD_COLUMNS = ("archivo", "cargado_en")


def with_amounts(df: DataFrame) -> DataFrame:
    """Add monto_bruto (quantity x price, exact) and monto_neto (rounded per line)."""
    gross = gross_amount("cantidad", "precio_unitario")
    return df.withColumn("monto_bruto", gross).withColumn("monto_neto", net_amount("monto_bruto", "descuento"))


PRODUCTS = SourceSpec(
    name="productos",
    columns=PRODUCT_COLUMNS,
    key="product_id",
    text=("product_id", "nombre", "categoria", "subcategoria", "marca"),
    numbers={"costo_unitario": PRICE},
)

CUSTOMERS = SourceSpec(
    name="clientes",
    columns=CUSTOMER_COLUMNS,
    key="customer_id",
    text=("customer_id", "nombre", "ciudad", "segmento"),
    dates=("fecha_registro",),
)

SALES = SourceSpec(
    name="ventas",
    columns=SALES_COLUMNS + SALES_LOAD_COLUMNS,
    key="order_id",
    text=("order_id", "customer_id", "product_id", "canal"),
    numbers={"cantidad": LongType(), "precio_unitario": PRICE, "descuento": DISCOUNT},
    dates=("fecha",),
    required_date="fecha",
    output=SALES_COLUMNS,
    derive=with_amounts,
)

STAGED_SALES_COLUMNS = SALES_COLUMNS + ("monto_bruto", "monto_neto")

# The same sales lines staged with their lineage: the surviving line keeps the file
# it came in and its load time (ties broken by the earlier load).
SALES_WITH_LINEAGE = replace(SALES, name="ventas_con_origen", output=None)


def stage_products(raw: DataFrame) -> DataFrame:
    """One typed row per trimmed product_id."""
    return stage(raw, PRODUCTS)


def stage_customers(raw: DataFrame) -> DataFrame:
    """One typed row per trimmed customer_id; an unreadable sign-up date becomes NULL."""
    return stage(raw, CUSTOMERS)


def stage_sales(raw: DataFrame) -> DataFrame:
    """One typed sale per trimmed order_id with gross and net amounts."""
    return stage(raw, SALES)


def preview_staged_sales(raw: DataFrame, n: int) -> DataFrame:
    """The staged sales of ``n`` orders, or of all if there are fewer.

    The orders are those of the first usable lines that a scan meets, so only a few files are opened
    to choose them. Then only lines of these orders are cleaned.
    """
    usable = raw.where(F.col(SALES.key).isNotNull() & parse_ymd(SALES.required_date).isNotNull())
    orders, lines = usable.select(clean_text(SALES.key).alias("k")), 4 * n
    while True:
        found = [row.k for row in orders.limit(lines).collect()]
        chosen = list(dict.fromkeys(found))[:n]
        if len(chosen) == n or len(found) < lines:
            break
        lines *= 4
    return stage_sales(raw.where(clean_text(SALES.key).isin(chosen)))


__all__ = [
    "CUSTOMERS",
    "PRODUCTS",
    "SALES",
    "STAGED_SALES_COLUMNS",
    "preview_staged_sales",
    "stage_customers",
    "stage_products",
    "stage_sales",
]
