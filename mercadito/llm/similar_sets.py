"""Near-duplicate documents: a similarity join on the Jaccard index of word n-grams.

Candidates come from chosen paths. A set of n-grams is embedded as a row of min-hashes, and two
sets share as many of these tokens as they are similar. In every run a set walks down a random
tree: at each node a few of its tokens are sampled, and for each one it goes on to the child
of that token. Sets that share the sampled tokens end in the same leaf; the sampling rate
keeps the expected number of shared leaves of a similar pair at one or more, so each run finds
it with a fixed chance, and there are as many runs as the target recall needs.

The sets of connected leaves are then compared exactly, all with all, in blocks. Only
n-grams held by two sets or more matter there, which are few among near copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from math import ceil, exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercadito.llm.components import components
from mercadito.llm.tables import may_match, stored, text_hash

TOKENS = 64
DEPTH = 4
BLOCK = 500  # sets that a task compares with as many others
ODD = np.random.default_rng(20_240_607).integers(1, 2**63, (TOKENS, 2), np.uint64) | np.uint64(1)
POWERS = np.cumprod(np.full(1 << 12, 0x100000001B3, np.uint64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a whole text's n-grams of words, without regard to case.

    A text of fewer than n words has one n-gram of all its words, one without words has none.
    """
    data = np.frombuffer((text or "").lower().encode(), np.uint8)
    inside = np.append(data > 32, False)
    begins = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
    if not len(begins):
        return np.zeros(0, np.uint64)
    place = np.arange(len(data)) - np.repeat(np.append(0, begins[1:]), np.diff(np.append(np.append(0, begins[1:]), len(data))))
    values = np.where(inside[:-1], (data.astype(np.uint64) + np.uint64(1)) * POWERS[place % len(POWERS)], np.uint64(0))
    words = mixed(np.add.reduceat(values, begins))
    n = min(n, len(words))
    grams = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + words[k : len(words) - n + 1 + k]
    return np.unique(mixed(grams))


def hashed(grams: np.ndarray) -> int:
    """A signed 64-bit hash of a whole set."""
    return int(mixed(grams).sum(dtype=np.uint64).astype(np.int64))


def min_hashes(grams: np.ndarray) -> np.ndarray:
    """TOKENS min-hashes of a set that isn't empty."""
    out = np.full(TOKENS, 2**64 - 1, np.uint64)
    for at in range(0, len(grams), 4096):
        part = grams[at : at + 4096]
        out = np.minimum(out, (part * ODD[:, :1] + (part >> np.uint64(32)) * ODD[:, 1:]).min(1))
    return out


def runs_needed(similarity: float, recall: float) -> int:
    """Runs after which a pair at the threshold shares a leaf with probability ``recall``.

    The shared nodes of such a pair are a branching process with one child per node on average.
    """
    found = 1.0
    for _ in range(DEPTH):
        found = 1 - exp(-found)
    return ceil(log(1 - recall) / log(1 - found))


def leaves(tokens: np.ndarray, similarity: float, runs: int) -> tuple[np.ndarray, np.ndarray]:
    """The leaves that each row of ``tokens`` reaches over all runs: row numbers and leaf keys."""
    limit = np.uint64(int(2**64 / (similarity * TOKENS)))
    names = mixed(np.arange(1, TOKENS + 1, dtype=np.uint64))
    rows, keys = [], []
    for run in range(runs):
        row, node = np.arange(len(tokens)), np.full(len(tokens), mixed(np.array([run + 1], np.uint64))[0])
        for _ in range(DEPTH):
            at, token = np.nonzero(mixed(node[:, None] ^ names) < limit)
            row, node = row[at], mixed(node[at] * np.uint64(31) + mixed(tokens[row[at], token] ^ names[token]))
        rows.append(row)
        keys.append(node)
    return np.concatenate(rows), np.concatenate(keys).view(np.int64)


def similar_documents(docs: DataFrame, similarity: float = 0.8, n: int = 5, recall: float = 0.999) -> DataFrame:
    """Class and number of links of every document in ``docs`` (doc_id, text).

    Two documents are linked if the Jaccard index of their sets of ``n``-word grams is at least
    ``similarity``. Returns doc_id, class_id (the least doc_id of the documents that links
    connect) and n_links (to how many other documents, copies counted each). Null texts and
    texts without words have no links and are classes of their own. Rows that repeat a doc_id
    count as a document each; one without a doc_id is only linked to its exact copies. Other
    columns are ignored.
    """
    return similar_rows(docs, similarity, n, recall).drop("text_hash")


def similar_rows(docs: DataFrame, similarity: float = 0.8, n: int = 5, recall: float = 0.999) -> DataFrame:
    """The result of ``similar_documents`` with each row's ``text_hash``, which tells rows of one doc_id apart."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    runs = runs_needed(similarity, recall)

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("doc_id").to_pylist(), batch.column("text")
            for at in range(0, len(ids), 2_000):
                sets = [shingles(t.as_py(), n) for t in texts[at : at + 2_000]]
                there = [k for k, s in enumerate(sets) if len(s)]
                keys: list[np.ndarray] = [np.zeros(0, np.int64)] * len(sets)
                if there:
                    row, key = leaves(np.stack([min_hashes(sets[k]) for k in there]), similarity, runs)
                    order = np.argsort(row, kind="stable")
                    for k, own in zip(there, np.split(key[order], np.cumsum(np.bincount(row, minlength=len(there)))[:-1])):
                        keys[k] = np.unique(own)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array(ids[at : at + 2_000], pa.int64()),
                        "text_hash": batch.column("text_hash")[at : at + 2_000],
                        "content": pa.array([hashed(s) if len(s) else None for s in sets], pa.int64()),
                        "leaves": pa.array(keys, pa.list_(pa.int64())),
                    }
                )

    hashed_docs = docs.withColumn("text_hash", text_hash(docs))
    walked = stored(hashed_docs.mapInArrow(paths, "doc_id bigint, text_hash bigint, content bigint, leaves array<bigint>"), "paths")
    # Documents with the same set are one text with copies, which goes on once.
    texts = walked.where("content is not null").groupBy("content")
    texts = texts.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("leaves").alias("leaves"))
    texts = stored(texts, "texts")
    reached = texts.select("content", F.explode("leaves").alias("leaf"))
    shared = reached.groupBy("leaf").agg(F.min("content").alias("b"), F.count("*").alias("n")).where("n > 1")
    # All texts of a leaf are linked to its least one. A text's own links are drawn together first, so a
    # crowd of near copies leaves few links between leaves.
    met = stored(reached.join(shared, "leaf").groupBy("content").agg(F.collect_set("b").alias("b"), F.min("b").alias("least")), "met")
    between = components(met.select(F.explode("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct())
    near = met.select("content", "least").join(between.withColumnRenamed("node", "least"), "least", "left")
    near = near.select(F.col("content").alias("node"), F.coalesce("component", "least").alias("component"))

    texts = texts.drop("leaves")
    links = stored(compared(docs, near, texts, similarity, n), "links")
    classes = components(links.select(F.col("content").alias("a"), F.col("first").alias("b")))
    classes = classes.withColumnRenamed("node", "content")
    total = links.groupBy("content").agg(F.sum("links").alias("links"))
    known = texts.join(classes, "content", "left").join(total, "content", "left")
    known = known.select("content", "doc_id", "copies", "links", F.coalesce("component", "content").alias("class"))
    least = known.groupBy("class").agg(F.min("doc_id").alias("class_id"))
    found = known.join(least, "class")
    found = found.select("content", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    rows = walked.select("doc_id", "text_hash", "content").join(found, "content", "left")
    return rows.select("doc_id", "text_hash", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def compared(docs: DataFrame, near: DataFrame, texts: DataFrame, similarity: float, n: int) -> DataFrame:
    """Exact comparison of the ``texts`` within each component of ``near`` (node, component).

    Returns content, links (documents the text is linked to) and first (the least content that
    those links connect it to). A component of many sets is dealt out in pairs of blocks, so no
    task holds more than two blocks of BLOCK sets or so.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [shingles(t.as_py(), n) for t in batch.column("text")]
            # Where several texts bear one doc_id, the join has brought them all.
            own = pa.array([hashed(g) == c for g, c in zip(grams, batch.column("content").to_pylist())], pa.bool_())
            yield batch.drop_columns(["text"]).append_column("grams", pa.array([g.tobytes() for g in grams], pa.binary())).filter(own)

    sizes = near.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    near = near.join(sizes, "component").withColumnRenamed("node", "content").join(texts, "content")
    near = stored(near, "candidates")
    rows = may_match(docs, near).join(near, "doc_id").select("content", "component", "blocks", "copies", "text")
    rows = rows.mapInArrow(sets, "content bigint, component bigint, blocks int, copies bigint, grams binary")
    own = F.pmod(F.xxhash64("content"), F.col("blocks")).cast("int")
    rows = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pair = (F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    rows = rows.select("component", *pair, "own", "content", "copies", "grams")
    rows = rows.repartition("component", "i", "j").sortWithinPartitions("component", "i", "j", "content")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for (_, i, j), group in groupby(each, key=lambda row: row[:3]):
            once = {row[4]: row[3:] for row in group}  # a repeated row brings its text again
            own, ids, copies, grams = zip(*once.values())
            out = block_links(np.array(own), i, j, np.array(ids), np.array(copies), grams, similarity)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in out], ["content", "links", "first"])

    return rows.mapInArrow(linked, "content bigint, links bigint, first bigint")


def block_links(
    own: np.ndarray, i: int, j: int, ids: np.ndarray, copies: np.ndarray, grams: tuple[bytes, ...], similarity: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between the sets of block i and those of block j (within it, if they are the same)."""
    sizes = np.array([len(g) // 8 for g in grams])
    _, gram, held = np.unique(np.frombuffer(b"".join(grams), np.uint64), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(ids)), sizes)
    several = held[gram] > 1
    row, gram = row[several], gram[several]
    _, gram = np.unique(gram, return_inverse=True)
    shared = np.zeros((len(ids), len(ids)), np.float32)
    order = np.argsort(gram, kind="stable")
    row, gram = row[order], gram[order]
    width = max(1, 16_000_000 // len(ids))
    for low in range(0, int(gram[-1]) + 1 if len(gram) else 0, width):
        a, b = np.searchsorted(gram, [low, low + width])
        has = np.zeros((len(ids), int(gram[b - 1]) - low + 1), np.float32)
        has[row[a:b], gram[a:b] - low] = 1
        shared += has @ has.T
    link = shared >= similarity * (sizes[:, None] + sizes - shared) - 1e-6
    np.fill_diagonal(link, False)
    if i != j:
        link &= own[:, None] != own
    links = link @ copies
    # ids are in ascending order, so the least id that links lead to is the least position.
    first = np.arange(len(ids))
    while True:
        near = np.minimum(first, np.where(link, first, len(ids)).min(1, initial=len(ids)))
        near = near[near]
        if (near == first).all():
            break
        first = near
    some = links > 0
    return ids[some], links[some], ids[first[some]]
