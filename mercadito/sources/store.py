"""A layered table store on Parquet and the session catalog.

Layers (``raw``, ``staging``, ``analytics``) are catalog databases below one root
folder. A table is replaced by writing a complete new version folder and only then
moving the catalog entry to it in place, so a build that fails part-way (for example on a
NOT NULL guard) leaves the previous table readable, and so does a stop at any catalog
statement. A partitioned table moves a partition at a time; what is left to move is noted with
the table, and the next write goes on there. Earlier versions stay on disk for the owner's
retention policy; this module never deletes data.

Keys are declared, not enforced: they are stored as table properties and checked
by the constraint audit.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

LAYER_COMMENTS = {
    "raw": "Sources as delivered: all text, untouched",
    "staging": "Cleaned, typed, one row per business key",
    "analytics": "Star schema and KPIs",
}

# Table property naming the version folder whose partitions are being switched in.
PENDING = "pending_switch"
# Table property naming the last list of partitions switched since aggregates last followed.
CHANGES = "changed_by"
# Table property naming the column that the table's index of keys follows.
KEY_INDEX = "key_index"
# Columns of the list of partitions that a switch moves.
SWITCH = {"value": StringType(), "written": BooleanType(), "moving": BooleanType()}
_SWITCH_ROW = StructType([StructField(name, dtype) for name, dtype in SWITCH.items()])


@dataclass(frozen=True)
class TableSpec:
    """Declared shape of a stored table.

    ``not_null`` columns are guarded at write time (a NULL fails the write);
    ``primary_key`` and ``foreign_keys`` (column -> (table, column)) are declared
    as table properties. ``partition_by`` gives one folder per value;
    ``cluster_by`` orders rows within each partition so Parquet min/max statistics
    can skip row groups.
    """

    layer: str
    name: str
    primary_key: tuple[str, ...] = ()
    foreign_keys: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    not_null: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()


def not_null_guard(column: str, table: str) -> Column:
    """The column itself, or a job failure when a value is NULL."""
    return F.when(F.col(column).isNull(), F.raise_error(F.lit(f"NULL in required column {table}.{column}"))).otherwise(
        F.col(column)
    )


def declared_keys(spec: TableSpec) -> dict[str, str]:
    """The keys of a table as they are stored among its properties."""
    keys = {}
    if spec.primary_key:
        keys["primary_key"] = ",".join(spec.primary_key)
    if spec.foreign_keys:
        keys["foreign_keys"] = ",".join(f"{c}->{t}.{rc}" for c, (t, rc) in spec.foreign_keys.items())
    return keys


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Lakehouse:
    """Layered tables and views below ``root``, registered in the session catalog.

    ``prefix`` is put before every database name so several stores can share a
    catalog (for example one per test).
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self._layers: set[str] = set()

    # -- layers ------------------------------------------------------------
    def database(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def ensure_layer(self, layer: str) -> str:
        """Create the layer's database if it does not exist yet."""
        db = self.database(layer)
        if layer not in self._layers:
            comment = LAYER_COMMENTS.get(layer, layer)
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{db}` COMMENT {_sql_text(comment)} "
                f"LOCATION {_sql_text(self.root + '/' + layer)}"
            )
            self._layers.add(layer)
        return db

    def qualified(self, layer: str, name: str) -> str:
        return f"`{self.database(layer)}`.`{name}`"

    # -- tables ------------------------------------------------------------
    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database(layer)}.{name}")

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(self.qualified(layer, name))

    def new_version_path(self, layer: str, name: str) -> str:
        stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
        return f"{self.root}/{layer}/{name}/v{stamp}-{uuid.uuid4().hex[:8]}"

    def write_table(self, df: DataFrame, spec: TableSpec, partitions: int | None = None) -> DataFrame:
        """Replace a table with ``df`` and return it as read back, columns in ``df``'s order."""
        self.ensure_layer(spec.layer)
        path = self._write_version(df, spec, partitions)
        self._point_table(spec, df, path)
        return self.read(spec.layer, spec.name).select(*df.columns)

    def write_tables(self, tables: Sequence[tuple[DataFrame, TableSpec]]) -> list[DataFrame]:
        """Replace several tables: all are written before the first one is switched.

        A source that can't be read or breaks a guard leaves every table as it was.
        """
        for _, spec in tables:
            self.ensure_layer(spec.layer)
        paths = [self._write_version(df, spec, None) for df, spec in tables]
        for (df, spec), path in zip(tables, paths, strict=True):
            self._point_table(spec, df, path)
        return [self.read(spec.layer, spec.name).select(*df.columns) for df, spec in tables]

    def replace_partitions(
        self, df: DataFrame, spec: TableSpec, affected: list, partitions: int | None = None
    ) -> DataFrame:
        """Replace only the ``affected`` partitions of a table partitioned by one column.

        ``df`` holds the complete new content of those partitions, which is written as a new
        version folder. Other partitions are not touched.
        """
        if len(spec.partition_by) != 1:
            raise ValueError("replace_partitions needs a table partitioned by exactly one column")
        self.finish_switch(spec)
        path = self._write_version(df, spec, partitions)
        self._switch_partitions(spec, path, {str(v) for v in affected})
        return self.read(spec.layer, spec.name).select(*df.columns)

    def _switch_partitions(self, spec: TableSpec, path: str, affected: set[str]) -> None:
        """Note which partitions are to move to the version at ``path``, then move them.

        The list is a file beside the version. It also names the partitions of earlier switches that
        aggregates have not followed yet, so the table's properties stay the same size.
        """
        written = self._partitions_written(path, spec.partition_by[0])
        earlier = set(self.changed_partitions(spec))
        days = [(v, v in written, v in affected) for v in sorted(affected | earlier)]
        listed = F.from_json(F.lit(json.dumps([dict(zip(SWITCH, day)) for day in days])), ArrayType(_SWITCH_ROW))
        self.spark.range(1, numPartitions=1).select(F.inline(listed)).write.parquet(f"{path}-switch")
        self.note(spec, {PENDING: path, CHANGES: path})
        self.finish_switch(spec)

    def note(self, spec: TableSpec, properties: Mapping[str, str]) -> None:
        """Store properties with a table."""
        noted = ", ".join(f"{_sql_text(name)} = {_sql_text(value)}" for name, value in properties.items())
        self.spark.sql(f"ALTER TABLE {self.qualified(spec.layer, spec.name)} SET TBLPROPERTIES ({noted})")

    def _partitions_written(self, path: str, column: str) -> set[str]:
        """The partition folders of a version that hold rows."""
        # With a schema given, Spark lists the files and opens none.
        files = self.spark.read.schema(f"`{column}` string").parquet(path).inputFiles()
        return {file.rpartition(f"/{column}=")[2].partition("/")[0] for file in files}

    def _partitions(self, spec: TableSpec) -> set[str]:
        """The partitions that the catalog lists for a table."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.qualified(spec.layer, spec.name)}").collect()
        return {row["partition"].partition("=")[2] for row in rows}

    def finish_switch(self, spec: TableSpec) -> None:
        """Move a table's partitions to the version noted as pending, if there is one.

        Each partition moves in one statement, from its old folder to its new one, so readers always
        find it. New partitions are added before empty ones are dropped. Every statement may be
        repeated, so a switch stopped at any of them can be run again.
        """
        path = self.declared(spec.layer, spec.name).get(PENDING) if self.exists(spec.layer, spec.name) else None
        if not path:
            return
        table, (column,) = self.qualified(spec.layer, spec.name), spec.partition_by
        days, there = [d for d in self._switched(path) if d.moving], self._partitions(spec)
        partition = lambda day: f"PARTITION (`{column}` = {_sql_text(day.value)})"
        folder = lambda day: f"LOCATION {_sql_text(f'{path}/{column}={day.value}')}"
        if added := [f"{partition(d)} {folder(d)}" for d in days if d.written and d.value not in there]:
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(added)}")
        for day in days:
            if day.written and day.value in there:
                self.spark.sql(f"ALTER TABLE {table} {partition(day)} SET {folder(day)}")
        if emptied := [partition(d) for d in days if not d.written and d.value in there]:
            self.spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(emptied)}")
        self.spark.sql(f"ALTER TABLE {table} UNSET TBLPROPERTIES IF EXISTS ('{PENDING}')")
        self.spark.catalog.refreshTable(f"{self.database(spec.layer)}.{spec.name}")

    def changed_partitions(self, spec: TableSpec) -> list[str]:
        """Values of the partitions replaced since ``forget_changes`` was last called."""
        path = self.declared(spec.layer, spec.name).get(CHANGES)
        return sorted(r.value for r in self._switched(path)) if path else []

    def _switched(self, path: str) -> list[Row]:
        """The noted partitions of the switch to the version at ``path``."""
        return self.spark.read.schema(_SWITCH_ROW).parquet(f"{path}-switch").collect()

    def forget_changes(self, spec: TableSpec) -> None:
        self.spark.sql(f"ALTER TABLE {self.qualified(spec.layer, spec.name)} UNSET TBLPROPERTIES IF EXISTS ('{CHANGES}')")

    def _write_version(self, df: DataFrame, spec: TableSpec, partitions: int | None) -> str:
        """Write ``df`` with the spec's guards and layout to a new version folder; return its path."""
        columns = list(df.columns)
        guarded = df.select(
            *[not_null_guard(c, spec.name).alias(c) if c in spec.not_null else F.col(c) for c in columns]
        )
        path = self.new_version_path(spec.layer, spec.name)
        if spec.partition_by:
            order = list(spec.partition_by) + list(spec.cluster_by)
            # Range partitioning on (partition, cluster) columns: every task writes a
            # contiguous slice of days, already sorted, so files stay few per day and a
            # heavy day is split across tasks instead of landing in one. Without a number given, Spark
            # joins small slices, as every task opens a file in each of its partitions.
            ranged = guarded.repartitionByRange(*([partitions] if partitions else []), *order)
            laid_out = ranged.sortWithinPartitions(*order)
            laid_out.write.mode("errorifexists").partitionBy(*spec.partition_by).parquet(path)
        elif spec.cluster_by:
            guarded.sortWithinPartitions(*spec.cluster_by).write.mode("errorifexists").parquet(path)
        else:
            guarded.write.mode("errorifexists").parquet(path)
        return path

    def _point_table(self, spec: TableSpec, df: DataFrame, path: str) -> None:
        """Make the version at ``path`` the content of a table.

        A table that has the same columns already is moved in place. Only a change of columns or
        partitioning has to drop the old entry first.
        """
        table = self.qualified(spec.layer, spec.name)
        fields = sorted(df.schema.fields, key=lambda f: f.name in spec.partition_by)
        if self._has_shape(spec, [(f.name, f.dataType.simpleString()) for f in fields]):
            if spec.partition_by:
                self.finish_switch(spec)
                self.spark.sql(f"ALTER TABLE {table} UNSET TBLPROPERTIES IF EXISTS ('{KEY_INDEX}')")
                column = spec.partition_by[0]
                self._switch_partitions(spec, path, self._partitions(spec) | self._partitions_written(path, column))
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION {_sql_text(path)}")
            self.spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({self.table_properties(spec)})")
            self.spark.catalog.refreshTable(f"{self.database(spec.layer)}.{spec.name}")
            return
        partition_clause = f" PARTITIONED BY ({', '.join(spec.partition_by)})" if spec.partition_by else ""
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self.spark.sql(
            f"CREATE TABLE {table} ({ddl}) USING parquet{partition_clause} "
            f"LOCATION {_sql_text(path)} TBLPROPERTIES ({self.table_properties(spec)})"
        )
        if spec.partition_by:
            self.spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")

    def _has_shape(self, spec: TableSpec, columns: list[tuple[str, str]]) -> bool:
        """Whether a table is there with just these columns and the spec's partitioning, by one column at most."""
        if len(spec.partition_by) > 1 or not self.exists(spec.layer, spec.name):
            return False
        own = self.declared(spec.layer, spec.name).get("partition_by", "")
        return self.read(spec.layer, spec.name).dtypes == columns and own == ",".join(spec.partition_by)

    def table_properties(self, spec: TableSpec) -> str:
        props = {"layer": spec.layer, **declared_keys(spec)}
        for name in ("not_null", "partition_by", "cluster_by"):
            if getattr(spec, name):
                props[name] = ",".join(getattr(spec, name))
        return ", ".join(f"{_sql_text(k)}={_sql_text(v)}" for k, v in props.items())

    def declared(self, layer: str, name: str) -> dict[str, str]:
        """The table properties stored with a table."""
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(layer, name)}").collect()
        return {r["key"]: r["value"] for r in rows}

    def location(self, layer: str, name: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(layer, name)}").collect()
        for r in rows:
            if r["col_name"] == "Location":
                return r["data_type"]
        raise LookupError(f"no location for {layer}.{name}")

    # -- views -------------------------------------------------------------
    def publish_view(self, layer: str, name: str, sql: str) -> DataFrame:
        """Create or replace a view from SQL text; it is resolved again on every read."""
        self.ensure_layer(layer)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(layer, name)} AS {sql}")
        return self.read(layer, name)
