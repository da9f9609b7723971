"""Packing of tokenized documents into sequences of a fixed length.

The planner sees only the histogram of piece lengths. It enumerates patterns of two or three
lengths that fill a sequence, fits how often to repeat each pattern by non-negative least
squares, rounds the counts down to what is there, and packs what is left (short pieces
above all) into the gaps by best fit. The plan says where the n-th piece of each length
goes, so Spark places all pieces by their rank within their length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercadito.llm.encoding import encoder, slices
from mercadito.llm.tables import stored

PIECES = pa.schema(
    [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]
)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, longest: int) -> DataFrame:
    """Each whole text's ids and an end id, cut into pieces only where it exceeds ``longest`` ids.

    Returns doc_id, piece, start, length and ids (little-endian 32-bit integers). Null and empty
    texts give one piece with the end id alone. Repeated rows give pieces each.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(tokenizer)
        for batch in batches:
            doc_ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
            for a, b in slices(texts):
                rows = [
                    (doc, k, at // 4, len(piece) // 4, piece)
                    for doc, ids in zip(doc_ids[a:b], known.encode(texts[a:b]))
                    for k, at in enumerate(range(0, len(ids) + 4, 4 * longest))
                    for piece in [(ids + end)[at : at + 4 * longest]]
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECES)], schema=PIECES)

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(cut, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Every sequence is filled without gaps from offset 0, and no piece is cut or dropped. Equal
    lengths are interchangeable, so ties fall as the pieces are stored. An empty table gives an
    empty result. Columns already named sequence_id or offset are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    given = pieces.columns
    rows = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    rows = rows.withColumn("_part", F.shiftright("_row", 33))
    parts = rows.groupBy("length", "_part").count()
    counts = {row.length: row.n for row in rows.groupBy("length").agg(F.count("*").alias("n")).collect()}
    if counts and not (min(counts) >= 1 and max(counts) <= capacity):
        raise ValueError(f"pieces have lengths from {min(counts)} to {max(counts)}; they must lie in 1 to {capacity}")
    # The rank within a length: pieces of earlier parts, and earlier ones of the same part.
    earlier = Window.partitionBy("length").orderBy("_part")
    parts = parts.select("length", "_part", (F.sum("count").over(earlier) - F.col("count")).alias("_earlier"))
    own = F.row_number().over(Window.partitionBy("_part", "length").orderBy("_row")) - 1
    ranked = rows.withColumn("_own", own).join(parts, ["_part", "length"])
    places = Places(plan(counts, capacity))
    spot = F.arrow_udf(places.find, "struct<sequence_id: bigint, offset: bigint>")
    placed = ranked.withColumn("_spot", spot(F.col("length"), F.col("_earlier") + F.col("_own")))
    return placed.select(*given, "_spot.sequence_id", "_spot.offset")


class Places:
    """Where the n-th piece of a length goes, for every length and n of a plan."""

    def __init__(self, groups: list[tuple[list[int], int]]) -> None:
        used: dict[int, int] = defaultdict(int)
        runs, sequence = [], 0
        for lengths, repeats in groups:
            offset = 0
            for length in lengths:
                runs.append((length << 40 | used[length], used[length], sequence, offset))
                used[length] += repeats
                offset += length
            sequence += repeats
        self.key, self.first, self.sequence, self.offset = np.array(sorted(runs), np.int64).reshape(-1, 4).T.copy()

    def find(self, length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = (np.asarray(a, np.int64) for a in (length, rank))
        at = np.searchsorted(self.key, length << 40 | rank, "right") - 1
        return pa.StructArray.from_arrays(
            [pa.array(self.sequence[at] + rank - self.first[at]), pa.array(self.offset[at])], ["sequence_id", "offset"]
        )


def plan(counts: dict[int, int], capacity: int, units: int = 64) -> list[tuple[list[int], int]]:
    """Groups of equal sequences: the lengths each holds, and how many there are."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    #: For each free space, the groups of open sequences that have it.
    open_: list[list[tuple[list[int], int]]] = [[] for _ in range(capacity + 1)]
    unit = -(-capacity // units)
    for pattern, repeats in fitted(left, capacity, unit):
        for lengths, n in drawn(left, pattern, repeats, unit, capacity):
            open_[capacity - sum(lengths)].append((lengths, n))
    free = np.array([sum(n for _, n in groups) for groups in open_])
    for length in range(capacity, 0, -1):
        n = int(left[length])
        while n:
            fits = np.flatnonzero(free[length:])
            if not len(fits):
                each = min(capacity // length, n)
                open_[gap := capacity - each * length].append(([length] * each, n // each))
                free[gap] += n // each
                n %= each
                continue
            gap = length + int(fits[0])
            lengths, there = open_[gap].pop()
            taken = min(n, there)
            if taken < there:
                open_[gap].append((lengths, there - taken))
            free[gap] -= taken
            open_[gap - length].append(([*lengths, length], taken))
            free[gap - length] += taken
            n -= taken
    return [group for groups in open_ for group in groups]


def fitted(left: np.ndarray, capacity: int, unit: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of two or three length classes that fill a sequence, and how often to use each.

    A class holds the lengths that round up to the same number of units.
    """
    top = capacity // unit
    classes = np.zeros(top + 2)
    np.add.at(classes, np.minimum(-(-np.arange(capacity + 1) // unit), top + 1), left)
    there = [u for u in range(1, top) if classes[u] >= 1]
    has = set(there)
    patterns = [(a, top - a) for a in there if a >= top - a and top - a in has]
    patterns += [(a, b, top - a - b) for a in there for b in there if a >= b >= top - a - b and top - a - b in has]
    if not patterns:
        return []
    uses = np.zeros((top, len(patterns)))
    for k, pattern in enumerate(patterns):
        np.add.at(uses[:, k], list(pattern), 1)
    # Long pieces are the hardest to place later, so a miss weighs as much as the length.
    weight = np.arange(top)
    repeats = nonnegative_least_squares(uses * weight[:, None], classes[:top] * weight)
    return sorted(((p, int(r + 0.5)) for p, r in zip(patterns, repeats) if r >= 0.5), reverse=True)


def drawn(
    left: np.ndarray, pattern: tuple[int, ...], repeats: int, unit: int, capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Take up to ``repeats`` sequences of a pattern from the lengths that are left.

    Each class gives its longest length, but the last piece is the longest that still fits,
    which mostly fills the sequence to the end.
    """
    while repeats:
        lengths: list[int] = []
        for k, u in enumerate(pattern):
            last = k == len(pattern) - 1
            low, high = (u - 1) * unit, capacity - sum(lengths) if last else u * unit
            span = left[low + 1 : high + 1].copy()
            for taken in lengths:
                if low < taken <= high:
                    span[taken - low - 1] -= 1
            there = np.flatnonzero(span > 0)
            if not len(there):
                return
            lengths.append(low + 1 + int(there[-1]))
        n = min(repeats, *(int(left[x]) // lengths.count(x) for x in lengths))
        for x in lengths:
            left[x] -= n
        repeats -= n
        yield lengths, n


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray, most: int = 2_000) -> np.ndarray:
    """The x >= 0 with the least |a x - b|, by the active-set method of Lawson and Hanson."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    small = 1e-9 * max(1.0, float(np.abs(a.T @ b).max()))
    for _ in range(most):
        slope = a.T @ (b - a @ x)
        slope[used] = 0
        best = int(slope.argmax())
        if slope[best] <= small:
            break
        used[best] = True
        while used.any():
            s = np.zeros_like(x)
            s[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            bad = used & (s <= 0)
            if not bad.any():
                x = s
                break
            step = (x[bad] / (x[bad] - s[bad] + 1e-300)).min()
            x = x + step * (s - x)
            used &= x > 1e-12
            x[~used] = 0
    return x
