"""Sales broken down at every level, and why they changed from one month to the next."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercadito.functions.money import MONEY, gross_amount, money_total
from mercadito.plans.kpis import DEFAULT_CALENDAR, Calendar
from mercadito.sources.store import Lakehouse, TableSpec

SALES_CUBE = TableSpec("analytics", "cubo_ventas")

# The cube's dimensions in order, each with its columns.
DIMENSIONS = {
    "periodo": ("anio", "mes"),
    "categoria": ("categoria",),
    "canal": ("canal",),
    "segmento": ("segmento",),
    "ciudad": ("ciudad",),
}


# What a customer's sales differ in. Segment and city are the customer's own.
OF_SALE = ("periodo", "categoria", "canal")


def _subsets(names: tuple[str, ...]) -> list[tuple[str, ...]]:
    return [s for size in range(len(names) + 1) for s in combinations(names, size)]


def _buyers(subset: tuple[str, ...]) -> str:
    """The column that counts buyers for the cube's subsets with just these dimensions of a sale."""
    return "_".join(("buyers", *subset))


def _first_of_customer(subset: tuple[str, ...]) -> Column:
    """1 on the first of a customer's rows with the same values in ``subset``, otherwise 0.

    Dimensions are sorted in a circle from the subset's first one, so that three orders serve all subsets.
    """
    start = next((d for d in subset if OF_SALE[OF_SALE.index(d) - 1] not in subset), OF_SALE[0])
    circle = OF_SALE[OF_SALE.index(start) :] + OF_SALE[: OF_SALE.index(start)]
    columns = [[c for d in part for c in DIMENSIONS[d]] for part in (circle[: len(subset)], circle[len(subset) :])]
    rows = Window.partitionBy("customer_id", *columns[0]).orderBy(*columns[1])
    return (F.col("customer_id").isNotNull() & (F.row_number().over(rows) == 1)).cast("bigint")


def sales_cube(wide_sales: DataFrame) -> DataFrame:
    """One row per subset of the dimensions and combination of their values that occurs.

    ``dimensiones`` names the subset. Columns outside it are NULL; inside it NULL is a value like any other.

    Sales are first added up per customer and combination. Of a customer's rows, the first with the same period,
    category or channel is marked, for every choice among the three. Adding up the marks gives distinct buyers, so rows
    are added up over all customers before the subsets multiply them. Every customer has one segment and city.
    """
    columns = [c for names in DIMENSIONS.values() for c in names]
    margin = F.col("monto_neto") - gross_amount("cantidad", "costo_unitario")
    finest = wide_sales.groupBy(*columns, "customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("monto_neto").alias("neto"), F.sum(margin).alias("margen")
    )
    choices = _subsets(OF_SALE)
    # Three dimensions of a sale tell a customer's rows apart, so each is the first of its kind.
    marks = {_buyers(s): _first_of_customer(s) for s in choices[:-1]}
    marks[_buyers(OF_SALE)] = F.col("customer_id").isNotNull().cast("bigint")
    sums = ["n", "neto", "margen", *marks]
    marked = finest.repartition("customer_id").withColumns(marks)
    cells = marked.groupBy(*columns).agg(*[F.sum(c).alias(c) for c in sums])
    levels = [[F.col(c) for d in subset for c in DIMENSIONS[d]] for subset in _subsets(tuple(DIMENSIONS))]
    inside = {name: F.grouping(names[0]) == 0 for name, names in DIMENSIONS.items()}
    added = cells.groupingSets(levels, *columns).agg(
        F.concat_ws(",", *[F.when(test, F.lit(name)) for name, test in inside.items()]).alias("dimensiones"),
        *[F.sum(c).alias(c) for c in sums],
    )
    chosen = F.concat_ws("_", F.lit("buyers"), *[F.when(F.array_contains(F.split("dimensiones", ","), d), F.lit(d)) for d in OF_SALE])
    buyers = F.coalesce(*[F.when(chosen == name, F.col(name)) for name in marks])
    return added.select(
        "dimensiones",
        *columns,
        F.col("n").alias("num_ordenes"),
        buyers.alias("clientes_activos"),
        F.round("neto", 2).cast(MONEY).alias("ventas_netas"),
        F.round("margen", 2).cast(MONEY).alias("margen"),
    )


def build_sales_cube(store: Lakehouse, wide_sales: DataFrame) -> DataFrame:
    """Write the cube to the analytics layer, replacing the last one."""
    return store.write_table(sales_cube(wide_sales), SALES_CUBE)


def sales_change(sales: DataFrame, products: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Change of net sales against the month before per category, split by cause.

    For a product sold in both months, ``volumen`` is what the change in units would have brought at the earlier
    price, and ``precio`` is the rest. Products that came or went count whole as ``entradas`` or ``salidas``.

    Every month's total per product counts once as that month and once as the month before the next, so
    the two meet in one aggregation instead of a join of the sales with themselves.
    """
    known = sales.where(calendar.covers() & F.col("cantidad").isNotNull() & F.col("monto_neto").isNotNull())
    monthly = known.groupBy("product_id", F.trunc("fecha", "month").alias("month")).agg(
        F.sum("cantidad").alias("units"), F.sum("monto_neto").alias("value")
    )
    as_current = F.struct("month", "units", "value", F.lit(0).cast("long").alias("units0"), F.lit(0).cast(MONEY).alias("value0"))
    as_earlier = F.struct(
        F.add_months("month", 1).alias("month"), F.lit(0).cast("long").alias("units"), F.lit(0).cast(MONEY).alias("value"),
        F.col("units").alias("units0"), F.col("value").alias("value0"),
    )
    monthly = monthly.withColumn("value", F.col("value").cast(MONEY))
    both = monthly.select("product_id", F.explode(F.array(as_current, as_earlier)).alias("m")).select("product_id", "m.*")
    first = F.add_months(F.trunc(F.lit(calendar.start).cast("date"), "month"), 1)
    both = both.where(F.col("month").between(first, F.lit(calendar.end).cast("date")))
    pairs = both.groupBy("product_id", "month").agg(
        *[F.sum(c).alias(c) for c in ("units", "units0")], *[F.sum(c).cast(MONEY).alias(c) for c in ("value", "value0")]
    )
    change = (F.col("value") - F.col("value0")).cast(MONEY)
    stayed, nothing = (F.col("units") > 0) & (F.col("units0") > 0), F.lit(0).cast(MONEY)
    volume = F.when(stayed, F.col("value0").cast("double") * (F.col("units") - F.col("units0")) / F.col("units0")).otherwise(0.0)
    causes = pairs.join(products.select("product_id", "categoria"), "product_id").select(
        "month", "categoria", "value", change.alias("change"), volume.alias("volume"),
        F.when(stayed, change.cast("double") - volume).otherwise(0.0).alias("price"),
        F.when(F.col("units0") <= 0, change).otherwise(nothing).alias("came"),
        F.when((F.col("units0") > 0) & ~stayed, change).otherwise(nothing).alias("went"),
    )
    return (
        causes.groupBy("month", "categoria")
        .agg(
            money_total("value").alias("ventas_netas"),
            money_total("change").alias("cambio"),
            F.round(F.sum("volume"), 6).alias("volumen"),
            F.round(F.sum("price"), 6).alias("precio"),
            money_total("came").alias("entradas"),
            money_total("went").alias("salidas"),
        )
        .select(F.year("month").cast("bigint").alias("anio"), F.month("month").cast("bigint").alias("mes"), "*")
        .drop("month")
    )
