"""Stored results named after the input files they were made from.

Cleaning a source gives the same rows as long as its files are the same. A snapshot is written by the
first job that needs it, and later jobs read it, from any session. A new, changed or removed file
gives the input another name, so a snapshot is never out of date.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def files_name(spark: SparkSession, source: str) -> str:
    """A name for the state of all files below ``source``: their paths, sizes and times of change.

    Spark lists and hashes the files; none is opened.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source)
    seen = [F.xxhash64(F.lit(salt), "path", "length", "modificationTime") for salt in ("a", "b")]
    # Sums do not depend on the order of files. Decimals keep them from running over.
    sums = [F.sum(h.cast("decimal(20,0)")).cast("string") for h in seen]
    return files.agg(F.sha2(F.concat_ws("|", F.count("path").cast("string"), *sums), 256).alias("name")).first().name[:40]


def snapshot(spark: SparkSession, source: str, folder: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The rows that ``build`` makes from the files below ``source``, stored below ``folder``.

    ``name`` says what is built; a change of its rules or columns needs a new one. Jobs that start
    at once may each write a copy, and readers take only finished ones. If files change while a
    copy is written, it serves this job alone.
    """
    before = files_name(spark, source)
    state = f"{folder.rstrip('/')}/{name}-{before}"
    try:
        finished = spark.read.schema("copy string").parquet(f"{state}/finished").agg(F.min("copy").alias("copy")).first().copy
    except AnalysisException:  # none was written yet
        finished = None
    rows = build()
    if finished is None:
        finished = f"{state}/copy-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(finished)
        if files_name(spark, source) == before:
            copy = spark.range(1).select(F.lit(finished).alias("copy"))
            copy.coalesce(1).write.mode("append").parquet(f"{state}/finished")
    return spark.read.schema(rows.schema).parquet(finished)
