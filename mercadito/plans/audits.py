"""Audits of the stored star: declared keys, orphans, physical layout and scan footprint."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercadito.plans.star import DIM_CUSTOMER, DIM_DATE, DIM_PRODUCT, FACT_SALES
from mercadito.session import written_once
from mercadito.sources.store import declared_keys


def _primary_key_violations(table: DataFrame, key: str) -> DataFrame:
    """Rows whose key is NULL or shared with another row (one shuffle on the key)."""
    per_key = table.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    bad = F.when(F.col(key).isNull() | (F.col("n") > 1), F.col("n")).otherwise(0)
    return per_key.agg(F.coalesce(F.sum(bad), F.lit(0)).cast("bigint").alias("filas_invalidas"))


def _foreign_key_violations(fact: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Fact rows whose non-NULL value matches no parent key.

    The fact is first reduced to one row per value (partial aggregation absorbs hot
    values), so the anti join compares distinct values, not sales lines.
    """
    values = fact.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    keys = parent.select(F.col(parent_key).alias(column)).where(F.col(column).isNotNull()).distinct()
    missing = values.join(keys, column, "left_anti")
    return missing.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("filas_invalidas"))


def audit_constraints(
    tables: Mapping[str, DataFrame], declared: Mapping[str, Mapping[str, str]] | None = None
) -> DataFrame:
    """One row per declared key of the star with the number of rows that break it.

    ``tables`` maps dim_cliente, dim_producto, dim_fecha and fact_ventas to their rows, and
    ``declared`` to the properties stored with them; without it the model's own keys are checked.
    """
    keys = declared or {spec.name: declared_keys(spec) for spec in (DIM_CUSTOMER, DIM_PRODUCT, DIM_DATE, FACT_SALES)}
    checks = []
    for table, own in keys.items():
        if own.get("primary_key"):
            checks.append((table, f"pk_{table}", "PRIMARY KEY", own["primary_key"], None))
        for link in filter(None, own.get("foreign_keys", "").split(",")):
            column, _, parent = link.partition("->")
            parent = parent.partition(".")[0]
            checks.append((table, f"fk_{table}_{parent.removeprefix('dim_')}", "FOREIGN KEY", column, parent))
    parts = []
    for table, name, kind, column, parent in checks:
        if parent is None:
            counted = _primary_key_violations(tables[table], column)
        else:
            counted = _foreign_key_violations(tables[table], column, tables[parent], column)
        parts.append(
            counted.select(
                F.lit(table).alias("tabla"),
                F.lit(name).alias("nombre_restriccion"),
                F.lit(kind).alias("tipo_restriccion"),
                F.lit(column).alias("columna"),
                F.lit(parent).cast("string").alias("tabla_referida"),
                "filas_invalidas",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_sales(fact: DataFrame, customers: DataFrame, products: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fact sales whose customer, product or date has no match in its dimension.

    The links of each sale to its dimensions are rows of one kind, so all missing values are
    found together, on distinct values. They are written out, so the join that looks up their sales is
    planned with their size: usually few, they are broadcast, and no sales line is shuffled.
    ``fact`` is read twice.
    """
    lookups = {"cliente": ("customer_id", customers), "producto": ("product_id", products), "fecha": ("fecha", calendar)}
    as_text = lambda column: F.date_format(column, "yyyy-MM-dd") if column == "fecha" else F.col(column)
    link = lambda label, column: F.struct(F.lit(label).alias("falta"), as_text(column).alias("valor"))
    links = fact.select("order_id", F.inline(F.array(*[link(label, column) for label, (column, _) in lookups.items()])))
    links = links.where("valor is not null")
    known = [dimension.select(F.inline(F.array(link(label, column)))) for label, (column, dimension) in lookups.items()]
    known = known[0].unionByName(known[1]).unionByName(known[2])
    missing = links.select("falta", "valor").distinct().join(known, ["falta", "valor"], "left_anti")
    missing = written_once(missing, "missing-values")
    return links.join(missing, ["falta", "valor"], "left_semi").select("order_id", "falta", "valor")


def layout_profile(stored_fact: DataFrame, partition_by: str = "fecha") -> DataFrame:
    """Rows, data files and clustering-column ranges per stored partition."""
    return (
        stored_fact.select(partition_by, "canal", "product_id", F.col("_metadata.file_path").alias("_file"))
        .groupBy(partition_by)
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("filas"),
            F.count_distinct("_file").cast("bigint").alias("archivos"),
            F.min("canal").alias("canal_min"),
            F.max("canal").alias("canal_max"),
            F.min("product_id").alias("product_min"),
            F.max("product_id").alias("product_max"),
        )
        .orderBy(partition_by)
    )


def scan_footprint(stored: DataFrame, label: str, predicate=None) -> DataFrame:
    """Rows, files and on-disk bytes a read must open, after partition pruning only.

    Pass a predicate on partition columns: on a partitioned table it prunes whole
    folders; on a flat table it prunes nothing, so the whole table is counted.
    Whole-file sizes are reported; row-group skipping inside a file is not modelled.
    """
    scanned = stored if predicate is None else stored.where(predicate)
    per_file = scanned.select(
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_size")
    ).groupBy("_file", "_size").agg(F.count(F.lit(1)).alias("_rows"))
    return per_file.agg(
        F.lit(label).alias("tabla"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("filas"),
        F.count(F.lit(1)).cast("bigint").alias("archivos"),
        F.coalesce(F.sum("_size"), F.lit(0)).cast("bigint").alias("bytes"),
    )
