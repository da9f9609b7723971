"""Benchmark passages in documents, found despite small edits.

The q-gram lemma: a passage of m characters that occurs with at most k edits shares at least
m - q + 1 - k q of its q-grams with the place where it occurs, on diagonals (place in the
document minus place in the passage) at most k apart. So each document's q-grams are looked up
among those of the benchmark, hits are counted per passage in overlapping bands of diagonals,
and only bands that reach the bound are aligned.

Q-grams that many places of the benchmark share, such as those of a ruled line, would give countless hits.
They are left out, and the bound of each passage is lowered by exactly their number. Passages
that are too short or have too few others are looked up by shorter q-grams.

Texts are compared as UTF-8 bytes, without regard to case and with white space as a space.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercadito.llm.tables import stored, text_hash
from mercadito.session import run_folder

SIZES = (12, 6, 3)  # of q-grams, the first that suits a passage
COMMON = 256  # places of the benchmark beyond which a q-gram is left out
WINDOW = 1 << 20  # bytes looked up at a time
HITS = 1 << 22  # hits held at a time
SPACED = np.arange(256, dtype=np.uint8)
SPACED[[9, 10, 11, 12, 13]] = 32
FOUND = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "text_hash", "item_id", "begin", "end")] + [("edits", pa.int32())]
)


def folded(texts: pa.Array) -> pa.Array:
    """Texts in lower case, as bytes. Each character becomes one character, so places stay the same.

    By way of upper case, letters with two small forms (such as the Greek sigma) become one.
    """
    return pc.utf8_lower(pc.utf8_upper(texts.cast(pa.large_string()))).cast(pa.large_binary())


def qgrams(text: np.ndarray, q: int) -> np.ndarray:
    """A 64-bit hash of the ``q`` bytes from each place on; those of 3 and 6 bytes are exact."""
    wide = text.astype(np.uint64)
    if len(text) < q:
        return np.zeros(0, np.uint64)
    grams = wide[:-2] | wide[1:-1] << np.uint64(8) | wide[2:] << np.uint64(16)
    if q > 3:
        grams = grams[:-3] | grams[3:] << np.uint64(24)
    if q > 6:
        mixed = grams[:-6] * np.uint64(0x9E3779B97F4A7C15)
        grams = mixed ^ mixed >> np.uint64(29) ^ (grams[6:] + np.uint64(0x7F4A7C15)) * np.uint64(0xC2B2AE3D27D4EB4F)
    return grams * np.uint64(0xFF51AFD7ED558CCD)


class Passages:
    """Q-grams of some benchmark passages, and how many edits each passage may have."""

    def __init__(self, items: list[tuple[tuple[int, ...], np.ndarray]], edits: np.ndarray, q: int, common: int | None) -> None:
        self.items, self.edits, self.q = items, edits, q
        grams = np.concatenate([qgrams(text, q) for _, text in items])
        n = np.array([len(text) - q + 1 for _, text in items])
        item, place = np.repeat(np.arange(len(n)), n), np.concatenate([np.arange(k) for k in n])
        if common is not None:
            _, which, counts = np.unique(grams, return_inverse=True, return_counts=True)
            rare = counts[which] <= common
            grams, item, place = grams[rare], item[rare], place[rare]
        self.least = np.bincount(item, minlength=len(n)) - edits * q
        self.step = int(edits.max()) + 1
        order = np.argsort(grams, kind="stable")
        self.grams, self.item, self.place = grams[order], item[order], place[order]
        self.bits = 64 - max(16, int(len(grams) * 32).bit_length())
        self.seen = np.zeros(1 << (64 - self.bits), bool)
        self.seen[grams >> np.uint64(self.bits)] = True

    def only(self, chosen: np.ndarray) -> Passages:
        """The chosen passages alone; q-grams that were left out stay so."""
        out = copy(self)
        own = chosen[self.item]
        out.items = [item for item, there in zip(self.items, chosen) if there]
        out.edits, out.least, out.step = self.edits[chosen], self.least[chosen], int(self.edits[chosen].max()) + 1
        out.grams, out.item, out.place = self.grams[own], (np.cumsum(chosen) - 1)[self.item[own]], self.place[own]
        return out

    def bands(self, data: np.ndarray) -> Iterator[tuple[int, int]]:
        """Passages and first diagonals of the bands of ``data`` that hold enough q-grams."""
        keys, held = [], 0
        for at in range(0, max(len(data) - self.q + 1, 0), WINDOW):
            grams = qgrams(data[at : at + WINDOW + self.q - 1], self.q)
            near = np.flatnonzero(self.seen[grams >> np.uint64(self.bits)])
            first = np.searchsorted(self.grams, grams[near], "left")
            n = np.searchsorted(self.grams, grams[near], "right") - first
            ends = np.cumsum(n)
            cuts = np.unique(np.searchsorted(ends, np.arange(HITS, int(ends[-1]) if len(ends) else 0, HITS)))
            for places, begin, n in zip(*(np.split(a, cuts) for a in (near + at, first, n))):
                # A hit for every place of the benchmark with the q-gram.
                hit = np.repeat(begin - np.cumsum(n) + n, n) + np.arange(n.sum())
                diagonal = np.repeat(places, n) - self.place[hit] + (1 << 20)
                keys.append(np.unique(self.item[hit] << 44 | diagonal // self.step, return_counts=True))
                held += len(keys[-1][0])
                if held > HITS:
                    keys, held = [_summed(keys)], 0
        if not keys:
            return
        found, counts = _summed(keys)
        # Each band with its right neighbour, and with its left one.
        right = np.zeros(len(found), np.int64)
        right[:-1] = np.where(found[1:] == found[:-1] + 1, counts[1:], 0)
        alone = np.append(True, found[1:] != found[:-1] + 1)[: len(found)]
        least = self.least[found >> 44]
        for key in chain(found[counts + right >= least].tolist(), (found[alone & (counts >= least)] - 1).tolist()):
            yield key >> 44, (key & (1 << 44) - 1) * self.step - (1 << 20)


def _summed(keys: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    found, where = np.unique(np.concatenate([k for k, _ in keys]), return_inverse=True)
    return found, np.bincount(where, np.concatenate([c for _, c in keys]), len(found)).astype(np.int64)


def looked_up(items: list[tuple[int, bytes]], share: float) -> list[Passages]:
    """Each passage in the index of the longest q-grams of which ``share`` edits leave one at least.

    Passages that hold hardly anything but common q-grams keep them all. Where even the shortest ones
    don't suit so many edits, a passage may have as many as they do.
    """
    same: dict[bytes, list[int]] = {}
    for item, text in items:
        same.setdefault(text, []).append(item)
    rest = [(tuple(own), SPACED[np.frombuffer(text, np.uint8)]) for text, own in same.items()]
    out = []
    for common in (COMMON, None):
        for q in SIZES:
            long = [item for item in rest if len(item[1]) >= q]
            if not long:
                continue
            sizes = np.array([len(text) for _, text in long])
            edits = np.minimum((sizes * share).astype(np.int64), (sizes - SIZES[-1]) // SIZES[-1])
            known = Passages(long, edits, q, common)
            suits = known.least > 0
            if suits.any():
                out.append(known.only(suits))
                done = {own for (own, _), there in zip(long, suits) if there}
                rest = [item for item in rest if item[0] not in done]
    return out


def align(passage: np.ndarray, region: np.ndarray) -> tuple[int, int, int]:
    """Least edits of the whole passage against a part of the region, and that part's begin and end.

    Only diagonals on which the passage lies within the region are computed; a column of the
    band holds cost and begin in one number, so that ties go to the earliest begin.
    """
    width, unit = len(region) - len(passage) + 1, 1 << 40
    cost = np.arange(width)
    slope = np.arange(width) * unit
    for i, c in enumerate(passage):
        best = cost + unit * (region[i : i + width] != c)
        best[:-1] = np.minimum(best[:-1], cost[1:] + unit)
        cost = np.minimum.accumulate(best - slope) + slope
    at = int(cost.argmin())
    return int(cost[at] >> 40), int(cost[at] & (unit - 1)), at + len(passage)


def place_in(raw: bytes, low: int, high: int, data: np.ndarray, known: Passages, band: tuple[int, int]):
    """The verified place of a band's passage in the document at ``low`` to ``high`` of ``data``, or None.

    Around the document stand bytes that occur in no text: where a passage is cut off at a
    document's begin or end, each missing character is an edit.
    """
    item, diagonal = band
    passage, edits = known.items[item][1], int(known.edits[item])
    begin, end = diagonal - edits, diagonal + 2 * known.step + len(passage) + edits
    region = np.pad(data[max(begin, low) : max(min(end, high), low)], (max(low - begin, 0), max(end - high, 0)), constant_values=255)
    same = region.tobytes().find(passage.tobytes())
    cost, a, b = (0, same, same + len(passage)) if same >= 0 else align(passage, region)
    if cost > edits:
        return None
    a, b = (len(raw[low : min(max(begin + x, low), high)].decode(errors="ignore")) for x in (a, b))
    return item, a, b, cost


def find_passages(docs: DataFrame, benchmark: DataFrame, share: float = 0.05, block: int = 4_000_000) -> DataFrame:
    """Places in ``docs`` (doc_id, text) where a passage of ``benchmark`` (item_id, text) occurs.

    Returns doc_id, item_id, begin and end (characters) and edits, at most ``share`` of the
    passage's length. Documents without a passage have no row; neither have null and empty
    texts. Short passages are found within words too; those of one or two bytes, which nearly every text
    holds, are left out. Repeated passages and documents are reported each.

    Passages are shipped to the tasks in blocks of ``block`` bytes or so, one after another, so no
    process holds more than one; a larger benchmark takes more passes over the documents.
    """
    return passage_rows(docs, benchmark, share, block).drop("text_hash")


def passage_rows(docs: DataFrame, benchmark: DataFrame, share: float = 0.05, block: int = 4_000_000) -> DataFrame:
    """The result of ``find_passages`` with each document's ``text_hash``, which tells rows of one doc_id apart."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_hash(docs).alias("text_hash"), F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text"))
    fields = "doc_id bigint, text_hash bigint, item_id bigint, begin bigint, end bigint, edits int"
    blocks = passage_blocks(benchmark, block)
    if not blocks:
        return spark.createDataFrame([], fields)
    path = run_folder(spark, "found-passages")
    for rows in blocks:
        items = [(item, bytes(text)) for item, text in rows.select("item_id", "text").collect()]
        if not items:  # a passage longer than a block
            continue
        known = spark.sparkContext.broadcast(looked_up(items, share))
        found = docs.mapInArrow(_finder(known), fields)
        if len(blocks) == 1:
            return found
        found.write.mode("append").parquet(path)
        known.destroy()
    return spark.read.schema(fields).parquet(path)


def passage_blocks(benchmark: DataFrame, block: int) -> list[DataFrame]:
    """Folded passages of three bytes or more (item_id, text) in tables of ``block`` bytes and at most one passage more."""

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, done = TaskContext.get().partitionId(), 0
        for batch in batches:
            text = folded(batch.column("text"))
            long = pc.greater_equal(pc.binary_length(text), SIZES[-1])
            item, text = batch.column("item_id").filter(long), text.filter(long)
            sizes = np.asarray(pc.binary_length(text), np.int64)
            ends = done + np.cumsum(sizes)
            done += int(sizes.sum())
            columns = [item, text.cast(pa.binary()), pa.array(np.full(len(item), part, np.int32)), pa.array(ends - sizes)]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "text", "part", "begin"])

    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), F.make_valid_utf8("text").alias("text"))
    items = stored(items.mapInArrow(placed, "item_id bigint, text binary, part int, begin bigint"), "passages")
    sizes = items.groupBy("part").agg(F.max(F.col("begin") + F.octet_length("text"))).orderBy("part").collect()
    ends = np.cumsum([size for _, size in sizes], dtype=np.int64)

    def since(place: int) -> Column:
        """Whether a passage begins at a place of the whole benchmark or later."""
        k = int(np.searchsorted(ends, place, "right"))
        if k == len(ends):
            return F.lit(False)
        part, size = sizes[k]
        return (F.col("part") > part) | ((F.col("part") == part) & (F.col("begin") >= place - int(ends[k]) + size))

    total = int(ends[-1]) if len(ends) else 0
    return [items.where(since(at) & ~since(at + block)) for at in range(0, total, block)]


def parts(batch: pa.RecordBatch, most: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in parts of about ``most`` bytes of text, and of one row at least."""
    ends = np.cumsum(np.asarray(pc.binary_length(batch.column("text")), np.int64) + 1)
    begin = 0
    while begin < len(ends):
        done = ends[begin - 1] if begin else 0
        end = max(int(np.searchsorted(ends, done + most, "right")), begin + 1)
        yield batch.slice(begin, end - begin)
        begin = end


def _finder(index):
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in parts(whole)):
            text = folded(batch.column("text"))
            ends = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
            raw, base = text.buffers()[2], int(ends[0])
            raw = raw.to_pybytes()[base : int(ends[-1])] if raw else b""
            data, ends = SPACED[np.frombuffer(raw, np.uint8)], ends - base
            rows = set()
            for known in index.value:
                for band in known.bands(data):
                    # Texts lie one behind another, so a band may touch the documents around its begin and end.
                    first, last = band[1], band[1] + 3 * known.step
                    for doc in range(max(int(np.searchsorted(ends, first, "right")) - 1, 0), len(ends) - 1):
                        if ends[doc] > last:
                            break
                        place = place_in(raw, int(ends[doc]), int(ends[doc + 1]), data, known, band)
                        if place:
                            rows.update((doc, item, *place[1:]) for item in known.items[place[0]][0])
            ids, hashes = batch.column("doc_id").to_pylist(), batch.column("text_hash").to_pylist()
            out = [(ids[doc], hashes[doc], *place) for doc, *place in sorted(rows)]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], f.type) for k, f in enumerate(FOUND)], schema=FOUND)

    return found
