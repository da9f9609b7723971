"""Tables written between the steps of an operator."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercadito.session import run_folder

BITS = 1 << 24


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the input tables in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to a new folder that all executors share, and read them back.

    Later steps then read fixed rows: nothing upstream runs again when a table is used more
    than once or an executor is lost.
    """
    path = run_folder(rows.sparkSession, name)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def text_hash(docs: DataFrame) -> Column:
    """A 64-bit hash of each row's text. With the doc_id it names a row where ids repeat."""
    return F.xxhash64(docs["text"])


def may_match(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``ids``, and few others; ``left_anti`` gives the other rows.

    Hashed ids are marked in a fixed number of bits, so at most BITS / 32 short rows are
    broadcast, whatever the number of ids. Filtering texts with it before a join spares the
    shuffle of those without a partner. With very many ids more rows pass, and the join that
    follows decides as before.
    """

    def bit(place: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), (place % 32).cast("int"))

    def place(of: DataFrame) -> Column:
        return F.pmod(F.xxhash64(of["doc_id"].cast("long")), F.lit(BITS))

    marks = ids.select(place(ids).alias("h")).groupBy(F.shiftright("h", 5).alias("_word"))
    marks = marks.agg(F.bit_or(bit(F.col("h"))).alias("_bits"))
    same = (F.shiftright(place(docs), 5) == marks["_word"]) & (marks["_bits"].bitwiseAND(bit(place(docs))) != 0)
    return docs.join(F.broadcast(marks), same, how)


def numbered(rows: DataFrame, name: str) -> DataFrame:
    """Rows stored with ``id``: 1, 2, 3 and so on, without gaps, in any order.

    A task numbers its own rows; only the number of rows of each task passes through the driver.
    """
    rows = stored(rows.withColumn("_place", F.monotonically_increasing_id()), name)
    task = F.shiftright("_place", 33)
    sizes = rows.groupBy(task.alias("_task")).count().orderBy("_task").collect()
    before = accumulate((size["count"] for size in sizes), initial=1)
    starts = rows.sparkSession.createDataFrame([(s["_task"], b) for s, b in zip(sizes, before)], "_task long, _start long")
    place = F.col("_place").bitwiseAND((1 << 33) - 1)
    return rows.join(F.broadcast(starts), task == F.col("_task")).withColumn("id", F.col("_start") + place).drop("_place", "_task", "_start")
