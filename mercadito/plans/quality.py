"""Data-quality views of the raw sources: what staging drops, and why."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercadito.functions.money import MONEY, round_ratio
from mercadito.functions.text import clean_text, is_readable_number, parse_ymd, strict_number
from mercadito.operators.dedupe import keep_first, nulls_last
from mercadito.operators.joins import broadcast_bounded
from mercadito.operators.recipe import raw_alias, survivor_order, typed_rows
from mercadito.plans.staging import CUSTOMERS, PRODUCTS, SALES, SALES_COLUMNS, SALES_LOAD_COLUMNS
from mercadito.session import written_once

REASON_NULL_KEY = "clave_nula"
REASON_BAD_DATE = "fecha_invalida"
REASON_DUPLICATE = "duplicado"

# Columns that say where a stored line stands, and the file metadata they come from.
PLACE = {"_file": "file_path", "_row": "row_index"}


def sales_drop_counts(raw_sales: DataFrame) -> DataFrame:
    """Raw sales lines removed by each staging rule, in the order the rules apply.

    One shuffle: rows are counted per trimmed order_id (NULL keys form one group,
    combined map-side), then the per-key counts are summed.
    """
    valid = parse_ymd("fecha").isNotNull()
    per_key = raw_sales.groupBy(clean_text("order_id").alias("k")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(valid, 1).otherwise(0)).alias("kept")
    )
    key_present = F.col("k").isNotNull()
    totals = per_key.agg(
        F.coalesce(F.sum(F.when(~key_present, F.col("n"))), F.lit(0)).cast("bigint").alias("null_key"),
        F.coalesce(F.sum(F.when(key_present, F.col("n") - F.col("kept"))), F.lit(0)).cast("bigint").alias("bad_date"),
        F.coalesce(F.sum(F.when(key_present & (F.col("kept") > 0), F.col("kept") - 1)), F.lit(0))
        .cast("bigint")
        .alias("dup"),
    )
    return totals.select(
        F.expr(
            f"stack(3, '{REASON_NULL_KEY}', null_key, '{REASON_BAD_DATE}', bad_date, '{REASON_DUPLICATE}', dup)"
        ).alias("motivo", "filas")
    )


def with_places(stored: DataFrame) -> DataFrame:
    """The lines of a stored table with their file and their row in it, which name a line in every later read."""
    return stored.select("*", *[F.col(f"_metadata.{field}").alias(name) for name, field in PLACE.items()])


def superseded_sales(lines: DataFrame) -> DataFrame:
    """The placed raw lines that lose to another line of their order, unchanged.

    Orders are counted by id alone. Only lines of repeated orders are cleaned and compared, as staging
    compares them; of lines with the same staged values, the earliest loaded survives.
    """
    columns = [c for c in (*SALES_COLUMNS, *SALES_LOAD_COLUMNS, *PLACE) if c in lines.columns]
    place = [raw_alias(c) for c in PLACE]
    order = clean_text(SALES.key)
    counted = lines.where(F.col(SALES.key).isNotNull()).groupBy(order.alias("_order")).agg(F.count(F.lit(1)).alias("_n"))
    repeated = written_once(counted.where("_n > 1").select("_order"), "repeated-orders")
    repeated = broadcast_bounded(repeated, repeated.count())  # few, so the lines needn't move to find them
    # Stored as they are: cleaning in the same step would read the dates of all lines before the join.
    contested = lines.select(*columns).join(repeated, order == F.col("_order"), "left_semi")
    contested = typed_rows(written_once(contested, "contested-sales"), SALES, carry=columns)
    tie_break = nulls_last([raw_alias(c) for c in ("cargado_en", "archivo", "order_id", *PLACE) if c in columns])
    survivors = keep_first(contested, [SALES.key], survivor_order(SALES) + tie_break).select(*place)
    lost = contested.join(survivors, place, "left_anti")
    return written_once(lost.select(*[F.col(raw_alias(c)).alias(c) for c in columns]), "superseded-sales")


def surviving_sales(lines: DataFrame, superseded: DataFrame) -> DataFrame:
    """The staged sales of placed raw lines, without those superseded. No line moves to find its order's others."""
    places = broadcast_bounded(superseded.select(*PLACE), superseded.count())
    return SALES.derive(typed_rows(lines.join(places, [*PLACE], "left_anti"), SALES))


def set_aside_sales(lines: DataFrame, superseded: DataFrame) -> DataFrame:
    """The placed raw lines that staging does not keep, unchanged, with the reason."""
    columns = [c for c in SALES_COLUMNS + SALES_LOAD_COLUMNS if c in lines.columns]
    reason = F.when(F.col(SALES.key).isNull(), REASON_NULL_KEY).when(parse_ymd("fecha").isNull(), REASON_BAD_DATE)
    unusable = lines.select(*columns, reason.alias("motivo")).where("motivo is not null")
    return unusable.unionByName(superseded.select(*columns, F.lit(REASON_DUPLICATE).alias("motivo")))


def sales_restatement_by_month(raw_sales: DataFrame) -> DataFrame:
    """Net sales per month by the first loaded version of every order and by its last one."""
    typed = SALES.derive(typed_rows(raw_sales, SALES, carry=["cargado_en"]))
    loaded, rest = F.col(raw_alias("cargado_en")), survivor_order(SALES)
    of_order = Window.partitionBy("order_id")
    ranked = typed.withColumns(
        {
            "_first": F.row_number().over(of_order.orderBy(loaded.asc_nulls_last(), *rest)) == 1,
            "_last": F.row_number().over(of_order.orderBy(loaded.desc_nulls_last(), *rest)) == 1,
        }
    ).where("_first or _last")
    month = F.trunc("fecha", "month")
    version = F.struct(month.alias("m"), F.col("monto_neto").alias("net"))
    orders = ranked.groupBy("order_id").agg(
        F.max(F.when(F.col("_first"), version)).alias("a"), F.max(F.when(F.col("_last"), version)).alias("b")
    )
    changed = (~F.col("a").eqNullSafe(F.col("b"))).cast("bigint")
    none = F.lit(None).cast("decimal(18,2)")
    sides = F.array(
        F.struct(F.col("a.m").alias("m"), F.col("a.net").alias("first"), none.alias("last"), changed.alias("changed")),
        F.struct(F.col("b.m").alias("m"), none.alias("first"), F.col("b.net").alias("last"), F.lit(0).cast("bigint").alias("changed")),
    )
    months = orders.select(F.inline(sides)).groupBy("m").agg(
        F.sum("first").cast(MONEY).alias("ventas_iniciales"),
        F.sum("last").cast(MONEY).alias("ventas_finales"),
        F.sum("changed").alias("ordenes_corregidas"),
    )
    moved = F.coalesce("ventas_finales", F.lit(0)) - F.coalesce("ventas_iniciales", F.lit(0))
    return months.select(
        F.year("m").cast("bigint").alias("anio"),
        F.month("m").cast("bigint").alias("mes"),
        "ventas_iniciales",
        "ventas_finales",
        moved.cast(MONEY).alias("ajuste"),
        "ordenes_corregidas",
    )


def _unreadable(raw: DataFrame, table: str, key: str, columns: dict, kept: Column) -> DataFrame:
    # Nearly every row is readable throughout. Only the others get a row per value and have their date read.
    unreadable = [~is_readable_number(c, dtype) for c, dtype in columns.items()]
    raw = raw.where(reduce(or_, unreadable)).where(kept)
    values = F.explode(
        F.array(*[F.struct(F.lit(c).alias("columna"), F.col(c).alias("valor")) for c in columns])
    ).alias("cell")
    cells = raw.select(F.col(key).alias("clave"), values).select("clave", "cell.columna", "cell.valor")
    readable = None
    for column, dtype in columns.items():
        test = F.when(F.col("columna") == column, is_readable_number("valor", dtype))
        readable = test if readable is None else F.coalesce(readable, test)
    return cells.where(~readable).select(F.lit(table).alias("tabla"), "clave", "columna", "valor")


def validate_casts(raw_products: DataFrame, raw_sales: DataFrame) -> DataFrame:
    """Raw values on rows staging keeps that are not readable numbers; empty means staging cannot fail."""
    product = F.col("product_id").isNotNull()
    sale = F.col("order_id").isNotNull() & parse_ymd("fecha").isNotNull()
    return _unreadable(raw_products, "productos", "product_id", dict(PRODUCTS.numbers), product).unionByName(
        _unreadable(raw_sales, "ventas", "order_id", dict(SALES.numbers), sale)
    )


def sales_duplicate_keys(raw_sales: DataFrame) -> DataFrame:
    """Order ids carried by two or more kept raw lines: copies, distinct staged versions, files."""
    typed = typed_rows(raw_sales, SALES, carry=["archivo"] if "archivo" in raw_sales.columns else [])
    # Few ids repeat: only their lines are compared.
    repeated = typed.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("order_id")
    typed = typed.join(repeated, "order_id", "left_semi")
    version = F.struct(*[c for c in SALES.staged_columns if c != SALES.key])
    archivos = F.count_distinct(raw_alias("archivo")) if "archivo" in raw_sales.columns else F.lit(0)
    return (
        typed.groupBy("order_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("copias"),
            F.count_distinct(version).cast("bigint").alias("versiones"),
            archivos.cast("bigint").alias("archivos"),
        )
    )


def customers_bad_signup(raw_customers: DataFrame) -> DataFrame:
    """Staged customers whose surviving raw row has sign-up text that could not be read as a date."""
    typed = typed_rows(raw_customers, CUSTOMERS, carry=["fecha_registro"])
    text = raw_alias("fecha_registro")
    survivors = keep_first(typed, [CUSTOMERS.key], survivor_order(CUSTOMERS) + nulls_last([text]))
    return survivors.where(
        F.col("fecha_registro").isNull() & (F.col(text) != "")
    ).select("customer_id", F.col(text).alias("fecha_registro_texto"))


def load_file_summary(raw_sales: DataFrame) -> DataFrame:
    """Per loaded file: load time, lines, lines without key, lines with an unreadable date, date span."""
    fecha = parse_ymd("fecha")
    return (
        raw_sales.select("archivo", "cargado_en", "order_id", fecha.alias("_fecha"))
        .groupBy("archivo")
        .agg(
            F.max("cargado_en").alias("cargado_en"),
            F.count(F.lit(1)).cast("bigint").alias("filas"),
            F.sum(F.when(F.col("order_id").isNull(), 1).otherwise(0)).cast("bigint").alias("sin_clave"),
            F.sum(F.when(F.col("order_id").isNotNull() & F.col("_fecha").isNull(), 1).otherwise(0))
            .cast("bigint")
            .alias("fecha_invalida"),
            F.min("_fecha").alias("fecha_min"),
            F.max("_fecha").alias("fecha_max"),
        )
        .orderBy("cargado_en", "archivo")
    )


def late_sales_by_month(raw_sales: DataFrame, dias: int = 7) -> DataFrame:
    """Per sale month: kept lines, lines loaded more than ``dias`` days after the sale, and their share."""
    fecha = parse_ymd("fecha")
    kept = raw_sales.where(F.col("order_id").isNotNull()).select(
        fecha.alias("_fecha"), F.to_date("cargado_en").alias("_loaded")
    ).where(F.col("_fecha").isNotNull())
    late = F.col("_loaded") > F.date_add("_fecha", dias)
    grouped = kept.groupBy(
        F.year("_fecha").cast("bigint").alias("anio"), F.month("_fecha").cast("bigint").alias("mes")
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("filas"),
        F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("tardias"),
    )
    pct = round_ratio(F.col("tardias").cast("decimal(20,0)"), F.col("filas").cast("decimal(20,0)"), 1, 100)
    return grouped.select("anio", "mes", "filas", "tardias", pct.cast("double").alias("pct_tardias")).orderBy(
        "anio", "mes"
    )
