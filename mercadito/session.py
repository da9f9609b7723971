"""Session settings the job relies on, and the shared folder it writes to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every entry point applies: exact (ANSI) casts and arithmetic, UTC dates,
# strict CSV parsing, and adaptive execution so joins and shuffles are re-planned from runtime sizes
# (coalesced small partitions, split skewed join partitions).
JOB_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    # Batches handed to Python are bounded by bytes too: ten thousand long texts would be gigabytes.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Parse every CSV field so a row with too few or too many fields fails the read
    # even when only some columns are used; raw loads read every column anyway.
    "spark.sql.csv.parser.columnPruning.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the job's settings to an existing session and return it."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


# A sales line takes about 20 bytes in a Parquet file and 400 in a task that sorts or counts lines. Spark's own
# bound of 128 MB per task would make that several gigabytes.
SCAN_SETTING, SCAN_BYTES = "spark.sql.files.maxPartitionBytes", "32m"


def bound_scans(spark: SparkSession) -> SparkSession:
    """Let a task read so little of a table that its rows fit in memory, unless the session has a bound of its own."""
    if spark.conf.get(SCAN_SETTING, None) is None:
        spark.conf.set(SCAN_SETTING, SCAN_BYTES)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder the job writes tables, checkpoints and stream state below.

    It is the folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``), so every executor reads what another wrote.
    A session without one falls back to its table warehouse, ``spark.sql.warehouse.dir``.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder below the shared folder for one run of ``name``."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written_once(rows: DataFrame, name: str) -> DataFrame:
    """Rows written to a new folder that all executors share, and read back.

    Steps that use them more than once don't run what is upstream again, and joins know their size.
    """
    path = run_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
