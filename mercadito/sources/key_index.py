"""An index from key to partition, for merges into tables that are partitioned by something else.

A merge has to find the partitions that hold earlier versions of its keys. The index lists every key
with its partitions, in buckets by key. Spark joins a batch with it in place: only the batch is
shuffled, and the table itself isn't read.

Entries are added before the table's partitions are switched, and none is taken away. An entry may
name a partition that its key has left since. That costs a look and never a row, and a merge that stops
at any point can simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from mercadito.sources.store import KEY_INDEX, Lakehouse, TableSpec


def _index_name(spec: TableSpec) -> str:
    return f"{spec.name}_indice"


def key_partitions(store: Lakehouse, spec: TableSpec, key: str) -> DataFrame:
    """Every key of a table partitioned by one column, with its partitions; built from the table where missing."""
    name = _index_name(spec)
    if store.declared(spec.layer, spec.name).get(KEY_INDEX) != key:
        table, buckets = store.qualified(spec.layer, name), int(store.spark.conf.get("spark.sql.shuffle.partitions"))
        entries = store.read(spec.layer, spec.name).select(key, *spec.partition_by).repartition(buckets, key)
        store.spark.sql(f"DROP TABLE IF EXISTS {table}")
        bucketed = entries.write.format("parquet").bucketBy(buckets, key).sortBy(key)
        bucketed.option("path", store.new_version_path(spec.layer, name)).saveAsTable(table)
        store.note(spec, {KEY_INDEX: key})
    return store.read(spec.layer, name)


def add_keys(store: Lakehouse, spec: TableSpec, key: str, entries: DataFrame) -> None:
    """Add pairs of key and partition to the index that ``key_partitions`` has built."""
    buckets = int(store.spark.conf.get("spark.sql.shuffle.partitions"))
    new = entries.select(key, *spec.partition_by).repartition(buckets, key)
    new.write.insertInto(store.qualified(spec.layer, _index_name(spec)))
