"""Token counts of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercadito.llm.encoding import encoder, slices


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024, text: str = "text") -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to documents.

    ``tokenizer`` is the path of a ``tokenizers`` file. Only the text column crosses to Python,
    in Arrow batches, and only lengths come back. Null and empty texts have 0 bytes and 0
    tokens. Repeated rows are counted each. Columns already named like a result are replaced.
    """

    @F.arrow_udf("bigint")
    def length(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = encoder(tokenizer)
        for batch in batches:
            texts = batch.to_pylist()
            counts = [len(ids) // 4 for a, b in slices(texts) for ids in known.encode(texts[a:b])]
            yield pa.array(counts, pa.int64())

    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumns({"n_bytes": F.octet_length(whole).cast("long"), "n_tokens": length(whole)}).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )
