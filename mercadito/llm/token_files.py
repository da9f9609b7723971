"""Token id files: one zstandard frame per document under a dictionary that all frames share.

A folder of token files holds

* ``dictionary``: one row with the trained dictionary and its hash;
* ``blocks``: rows in ascending document order. A block holds the frames of some thousand
  documents, one behind another, with each frame's document, token count and byte offset,
  the hash of the dictionary it needs, and the ids before it in its shard (its writing task).

A single short document is read by skipping to its block (Parquet keeps the lowest and
highest document of every row group) and decompressing only its own frame.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercadito.llm.encoding import encoder, slices

BLOCKS = (
    "shard int, first_doc bigint, last_doc bigint, start bigint, n_ids bigint, dictionary string, "
    "doc_ids array<bigint>, lengths array<bigint>, offsets array<bigint>, frames binary"
)
BLOCK_SCHEMA = pa.schema(
    [("shard", pa.int32()), ("first_doc", pa.int64()), ("last_doc", pa.int64())]
    + [("start", pa.int64()), ("n_ids", pa.int64())]
    + [("dictionary", pa.string())]
    + [(name, pa.list_(pa.int64())) for name in ("doc_ids", "lengths", "offsets")]
    + [("frames", pa.binary())]
)
TOKEN_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())]
)


def train_dictionary(
    docs: DataFrame, tokenizer: str, end_id: int, samples: int = 1000, longest: int = 20_000, size: int = 64_000
) -> bytes:
    """A dictionary trained on the id arrays of a bounded sample.

    The sample is the ``samples`` documents with the lowest hashed ids among those of at most
    ``longest`` characters: short documents gain most from a dictionary. With too few of
    them to train on, the dictionary is empty and frames stand alone.
    """
    short = docs.where(F.length("text").between(1, longest))
    chosen = short.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(samples)
    texts = [row.text for row in short.join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").collect()]
    end = np.array([end_id], "<u4").tobytes()
    arrays = [ids + end for ids in encoder(tokenizer).encode(texts)]
    try:
        return zstandard.train_dictionary(size, arrays).as_bytes()
    except zstandard.ZstdError:
        return b""


def _dictionary(raw: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(raw) if raw else None


def write_token_files(
    docs: DataFrame, tokenizer: str, path: str, end_id: int, level: int = 1, block_bytes: int = 8_000_000
) -> None:
    """Encode every whole text of ``docs`` (doc_id, text), append ``end_id``, and write the files.

    Null and empty texts hold the end id alone. Rows that share a doc_id are kept, side by
    side; a null doc_id comes first. Other columns are ignored. An empty table gives files
    without blocks.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    raw = train_dictionary(docs, tokenizer, end_id)
    name = hashlib.sha256(raw).hexdigest()
    spark.createDataFrame([(name, bytearray(raw))], "hash string, dictionary binary").coalesce(1).write.parquet(
        f"{path}/dictionary"
    )
    end = np.array([end_id], "<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, known = TaskContext.get().partitionId(), encoder(tokenizer)
        compress = zstandard.ZstdCompressor(level=level, dict_data=_dictionary(raw)).compress
        ids, lengths, offsets, frames, size, start = [], [], [], [], 0, 0

        def block() -> pa.RecordBatch:
            there = [i for i in ids if i is not None]
            row = [shard, min(there, default=None), max(there, default=None), start, sum(lengths), name]
            row += [ids, lengths, offsets, b"".join(frames)]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, BLOCK_SCHEMA)], schema=BLOCK_SCHEMA)

        for batch in batches:
            doc_ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
            for a, b in slices(texts):
                for doc, tokens in zip(doc_ids[a:b], known.encode(texts[a:b])):
                    frame = compress(tokens + end)
                    ids.append(doc)
                    lengths.append(len(tokens) // 4 + 1)
                    offsets.append(size)
                    frames.append(frame)
                    size += len(frame)
                    if size >= block_bytes:
                        yield block()
                        start += sum(lengths)
                        ids, lengths, offsets, frames, size = [], [], [], [], 0
        if ids:
            yield block()

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, BLOCKS).write.option("compression", "uncompressed").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Every document's ids: doc_id, start, n_tokens and ids (little-endian 32-bit integers).

    ``start`` counts the ids of all documents before it. ``doc_ids`` limits the read to the
    blocks and frames of those documents.
    """
    (kept,) = spark.read.parquet(f"{path}/dictionary").collect()
    raw, name = bytes(kept.dictionary), kept.hash
    wanted = None if doc_ids is None else frozenset(doc_ids)
    stored = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")

    # Ids before each shard: one number for every task that wrote, so it is small enough to ship.
    sizes = sorted(stored.groupBy("shard").agg(F.sum("n_ids").alias("n")).collect())
    starts = dict(zip((s.shard for s in sizes), accumulate((s.n for s in sizes), initial=0)))

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor(dict_data=_dictionary(raw)).decompress
        for row in (row for batch in batches for row in batch.to_pylist()):
            if row["dictionary"] != name:
                raise ValueError(f"block needs dictionary {row['dictionary']}, the folder has {name}")
            data, ends = memoryview(row["frames"]), [*row["offsets"][1:], len(row["frames"])]
            start, out, size = starts[row["shard"]] + row["start"], [], 0
            for doc, n, begin, end in zip(row["doc_ids"], row["lengths"], row["offsets"], ends):
                if wanted is None or doc in wanted:
                    out.append((doc, start, n, decompress(data[begin:end])))
                    size += 4 * n
                start += n
                if size > 16_000_000:
                    yield _tokens(out)
                    out, size = [], 0
            if out:
                yield _tokens(out)

    if wanted is not None:
        stored = stored.where((F.col("last_doc") >= min(wanted)) & (F.col("first_doc") <= max(wanted)))
        stored = stored.where(F.arrays_overlap("doc_ids", F.lit(sorted(wanted))))
    return stored.mapInArrow(frames, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def _tokens(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), TOKEN_SCHEMA)], schema=TOKEN_SCHEMA)
