"""Removal of long passages that occur earlier in the corpus, byte for byte.

Names stand for strings: equal strings have equal names. The name of a string twice as long is made
from the names of its halves, so each turn compares strings of growing length, and places whose
name is unique drop out before the next:

1. Of every ``SPAN`` bytes that begin somewhere, one place inside speaks for them: the one whose
   ``CORE`` bytes have the least name. Equal spans choose the same place. Spark sorts the
   places by their names; a core that occurs once can't lie in a repeat.
2. The spans that a place speaks for lie in one stretch of text. Where the same stretch occurred
   earlier, all its spans did.
3. Only places whose core occurs in different stretches are left (around edits, and at the
   ends of shared passages). Their spans are named and sorted one by one.

Names are 64-bit hashes, compared together with the core's name where there are two.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercadito.llm.tables import stored

SPAN, CORE, HALF = 100, 32, 64
PART = 1 << 19  # spans of a text that are worked on at a time
FACTORS = np.random.default_rng(8).integers(1, 2**63, 12, np.uint64) | np.uint64(1)
RESULT = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"


def spread(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * FACTORS[8]
    x = (x ^ (x >> np.uint64(27))) * FACTORS[9]
    return x ^ (x >> np.uint64(31))


def names(text: np.ndarray) -> dict[int, np.ndarray]:
    """Names of the CORE and the HALF bytes from each place on, by doubling from single bytes."""
    name, out, size = (text.astype(np.uint64) + np.uint64(1)) * FACTORS[7], {}, 1
    for factor in FACTORS[: HALF.bit_length() - 1]:
        name = name[:-size] * factor + name[size:]
        name ^= name >> np.uint64(29)
        size *= 2
        if size in (CORE, HALF):
            out[size] = name
    return out


def span_names(half: np.ndarray, begins: np.ndarray) -> np.ndarray:
    return spread(half[begins] * FACTORS[10] + half[begins + SPAN - HALF])


def places(text: np.ndarray) -> tuple[np.ndarray, ...]:
    """Core name, stretch name, first span and number of spans of each place that speaks for spans."""
    found = []
    for at in range(0, len(text) - SPAN + 1, PART):
        known = names(text[at : at + PART + SPAN - 1])
        core, half = spread(known[CORE]), known[HALF]
        # Least name in each window of places; the low bits hold the place, so the leftmost wins a tie.
        low = np.uint64((1 << 20) - 1)
        least, width, size = core & ~low | np.arange(len(core), dtype=np.uint64), SPAN - CORE + 1, 1
        while 2 * size <= width:
            least, size = np.minimum(least[:-size], least[size:]), 2 * size
        least = np.minimum(least[: len(least) - width + size], least[width - size :])
        place = (least & low).astype(np.int64)
        first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        n = np.diff(np.append(first, len(place)))
        place, size = place[first], n + SPAN - 1
        stretch = half[first] * FACTORS[0] + half[first + size - HALF] * FACTORS[1] + half[first + np.minimum(HALF, size - HALF)] * FACTORS[2]
        stretch = spread(stretch + size.astype(np.uint64) * FACTORS[3] + (place - first).astype(np.uint64) * FACTORS[4])
        found.append((core[place].view(np.int64), stretch.view(np.int64), first + at, n))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 4


def removed(text: bytes, begins: np.ndarray, ends: np.ndarray) -> tuple[int, int, int, str]:
    """Size, removed bytes, maximal removed runs and the hash of what is left, without begins to ends."""
    order = np.argsort(begins, kind="stable")
    begins, ends = begins[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.append(True, begins[1:] > ends[:-1])) if len(begins) else begins
    cuts = list(zip(begins[new].tolist(), ends[np.append(new[1:], len(ends)) - 1].tolist())) if len(begins) else []
    kept, at, view = hashlib.sha256(), 0, memoryview(text)
    for begin, end in cuts:
        kept.update(view[at:begin])
        at = end
    kept.update(view[at:])
    return len(text), sum(e - b for b, e in cuts), len(cuts), kept.hexdigest()


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of each text of ``docs`` (doc_id, text) without bytes that repeat earlier ones.

    A byte goes if it lies in SPAN bytes that also begin earlier: in a text with a smaller doc_id, or
    further ahead in the same text. All spans are judged on the texts as given. Returns doc_id,
    n_bytes, n_removed, n_spans (maximal removed runs) and kept_sha256 of the bytes left.
    Null and empty texts have no bytes. Rows with one doc_id, or without any, are texts each, in
    no certain order among themselves. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text"))
    ids = docs.groupBy("doc_id").count()
    if ids.where("count > 1 or doc_id is null").isEmpty():
        docs = docs.withColumn("row", F.col("doc_id"))
    else:
        docs = stored(docs.orderBy("doc_id").withColumn("row", F.monotonically_increasing_id()), "numbered")

    def speaking(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text")):
                core, stretch, first, n = places(np.frombuffer(text.as_py(), np.uint8))
                if len(core):
                    found.append((core, stretch, np.full(len(core), row), first, n.astype(np.int32)))
            if found:
                core, stretch, row, first, n = map(np.concatenate, zip(*found))
                # Of equal stretches in a batch only the earliest is still in question.
                order = np.lexsort((first, row, stretch, core))
                again = np.zeros(len(core), bool)
                again[order[1:]] = (core[order[1:]] == core[order[:-1]]) & (stretch[order[1:]] == stretch[order[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in (core, stretch, row, first, n, again)],
                    ["core", "stretch", "row", "first", "n", "known"],
                )

    rows = docs.select("row", "text").mapInArrow(
        speaking, "core bigint, stretch bigint, row bigint, first bigint, n int, known boolean"
    )
    # Known repeats need no comparison and are spread, so a passage that is everywhere fills no task.
    spread_out = F.when(F.col("known"), F.xxhash64("row", "first"))
    order = Window.partitionBy("core", spread_out).orderBy("stretch", "row", "first")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rows.withColumns(
        {
            "again": F.col("known") | F.coalesce(F.lag("stretch").over(order) == F.col("stretch"), F.lit(False)),
            "open": F.first("stretch").over(whole) != F.last("stretch").over(whole),
        }
    ).where("again or open")
    marks = rows.groupBy("row").agg(F.collect_list(F.struct("first", "n", "again")).alias("marks"))

    settled = stored(docs.join(marks, "row", "left").mapInArrow(_settled, f"{RESULT}, {OPEN}"), "settled")
    left = settled.where("text is not null")
    spans = left.select("row", "text", "firsts", "ns").mapInArrow(_named, "name bigint, row bigint, begin bigint")
    earlier = Window.partitionBy("name").orderBy("row", "begin")
    spans = spans.withColumn("k", F.row_number().over(earlier)).where("k > 1").groupBy("row")
    spans = spans.agg(F.collect_list("begin").alias("more"))
    last = left.select("doc_id", "row", "text", "begins", "ends").join(spans, "row", "left").mapInArrow(_finished, RESULT)
    return settled.where("text is null").select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").unionAll(last)


OPEN = "row bigint, text binary, firsts array<bigint>, ns array<bigint>, begins array<bigint>, ends array<bigint>"
FINISHED = pa.schema(
    [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())]
)
SETTLED = pa.schema(
    [*FINISHED, ("row", pa.int64()), ("text", pa.binary())]
    + [(name, pa.list_(pa.int64())) for name in ("firsts", "ns", "begins", "ends")]
)


def _settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finish the texts whose repeats are known; hand on the others with their open places."""
    for batch in batches:
        out = []
        for doc, text, row, marks in zip(*(batch.column(c) for c in ("doc_id", "text", "row", "marks"))):
            marks = marks.values.flatten() if marks.is_valid else [np.zeros(0, np.int64)] * 3
            first, n, again = (np.asarray(m) for m in marks)
            again = again.astype(bool)
            begins, ends = first[again], (first + n + SPAN - 1)[again]
            if again.all():
                out.append((doc.as_py(), *removed(text.as_py(), begins, ends), row.as_py(), *[None] * 5))
            else:
                out.append((doc.as_py(), *[None] * 4, row.as_py(), text.as_py(), first[~again], n[~again], begins, ends))
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), SETTLED)], schema=SETTLED)


def _named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Names of all spans that open places speak for."""
    for batch in batches:
        for row, text, firsts, ns in zip(*(batch.column(c) for c in ("row", "text", "firsts", "ns"))):
            data, firsts, ns = np.frombuffer(text.as_py(), np.uint8), np.asarray(firsts.values), np.asarray(ns.values)
            begins = np.sort(np.repeat(firsts - np.cumsum(ns) + ns, ns) + np.arange(ns.sum()))
            for at in range(0, len(data), PART):
                own = begins[np.searchsorted(begins, at) : np.searchsorted(begins, at + PART)]
                if len(own):
                    name = span_names(names(data[at : at + PART + SPAN - 1])[HALF], own - at).view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(name), pa.array(np.full(len(own), row.as_py())), pa.array(own)], ["name", "row", "begin"]
                    )


def _finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for doc, text, begins, ends, more in zip(*(batch.column(c) for c in ("doc_id", "text", "begins", "ends", "more"))):
            more = np.asarray(more.values) if more.is_valid else np.zeros(0, np.int64)
            begins, ends = np.append(np.asarray(begins.values), more), np.append(np.asarray(ends.values), more + SPAN)
            out.append((doc.as_py(), *removed(text.as_py(), begins.astype(np.int64), ends.astype(np.int64))))
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), FINISHED)], schema=FINISHED)
