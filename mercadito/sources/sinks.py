"""File sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV with a header row, replacing earlier output at ``path``.

    Values are written untrimmed; NULL becomes an empty field and an empty string
    a quoted empty field; ``read_csv`` keeps the two apart.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read what ``write_csv`` wrote, with the types it had.

    The reader gives an unquoted empty field the text named as null value, and a quoted one the
    empty text. A null value that no field holds therefore keeps NULL and '' apart.
    """
    return spark.read.csv(path, header=True, schema=schema, mode="FAILFAST", enforceSchema=True, nullValue="\0null")
