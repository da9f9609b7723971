"""Exact search for the vectors with the largest inner products, over a pivot-distance index.

One more coordinate gives every vector the same length; then the largest inner products belong
to the nearest vectors, and the triangle inequality holds. The index keys each vector by its
nearest pivot and its distance from it, and cuts each pivot's vectors into rings by distance.
A query first searches the ring around it. Its k-th result bounds how far a better one can be,
and only rings that may reach within that distance are searched after it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercadito.llm.tables import stored

PIVOTS = 32
RINGS = 64  # for each pivot at most
FULL = 1_000  # vectors that are worth a ring of their own
BLOCK = 4_096  # vectors that are searched at once
NONE = -(2**62)  # score of a query with itself
SLACK = 1e-6  # share by which distances may be off from rounding
GATHERED = pa.schema([("ring", pa.int32()), ("ids", pa.list_(pa.int64())), ("vs", pa.binary())])
HITS = "query_id bigint, vec_id bigint, score bigint"


def whole_numbers(vectors: DataFrame, scale: float) -> DataFrame:
    """vec_id and v, the components times ``scale`` rounded down; vectors with a gap are left out."""
    parts = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(F.col("embedding").isNotNull() & finite)
    return kept.select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(parts, lambda x: F.floor(x * scale)).alias("v"))


def filled(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as the rows of a matrix; shorter ones are filled up with zeros."""
    ends = np.asarray(column.offsets)
    sizes = np.diff(ends)
    out = np.zeros((len(column), width), np.int64)
    out[np.repeat(np.arange(len(column)), sizes), np.arange(sizes.sum()) - np.repeat(ends[:-1] - ends[0], sizes)] = column.flatten()
    return out


def unpacked(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int64).reshape(len(column), width)


def packed(v: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in v], pa.binary())


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` with all rows of ``b``."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2**53:  # then floating point is exact, and fast
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


class Index:
    """What a task needs to know of the index: pivots and, once known, the rings' reach."""

    def __init__(self, pivots: np.ndarray, longest: float) -> None:
        self.pivots, self.longest = pivots, longest
        self.height = np.sqrt(np.maximum(longest - (pivots.astype(float) ** 2).sum(1), 0))

    def distances(self, v: np.ndarray, query: bool) -> np.ndarray:
        """From each vector to each pivot, with the added coordinate (0 for a query)."""
        square = (v.astype(float) ** 2).sum(1)
        height = np.zeros(len(v)) if query else np.sqrt(np.maximum(self.longest - square, 0))
        flat = square[:, None] + (self.pivots.astype(float) ** 2).sum(1) - 2.0 * products(v, self.pivots)
        return np.sqrt(np.maximum(flat, 0) + (height[:, None] - self.height) ** 2)

    def nearest_possible(self, distance: np.ndarray, rings: np.ndarray) -> np.ndarray:
        """For each query and ring (pivot, least and greatest distance): how near a vector may be."""
        to = distance[:, rings[:, 0].astype(int)]
        return np.maximum(np.maximum(rings[:, 1] - to, to - rings[:, 2]), 0)


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256.0) -> DataFrame:
    """The ``k`` vectors (vec_id, embedding) with the largest inner products for each query.

    Components count as floor(``scale`` x). Returns query_id, rank from 1, vec_id and score; ties go
    to the smaller vec_id, and a query is never its own result. Vectors that are null or hold a
    null or non-finite component take no part; missing components at the end count as 0. With
    fewer than k other vectors all are returned. A repeated vec_id counts as vectors each among the
    results, but as one query: its least vector asks.
    """
    spark = vectors.sparkSession
    rows, asked = whole_numbers(vectors, scale), whole_numbers(queries, scale)
    asked = asked.groupBy("vec_id").agg(F.min("v").alias("v"))
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    longest, width, n = rows.agg(F.max(square), F.max(F.size("v")), F.count("*")).first()
    wider, n_asked = asked.agg(F.max(F.size("v")), F.count("*")).first()
    if not n or not n_asked:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    width = max(width, wider, 1)
    first = rows.orderBy(F.xxhash64("vec_id"), "vec_id", "v").limit(PIVOTS).collect()
    index = Index(np.array([r.v + [0] * (width - len(r.v)) for r in first], np.int64), longest)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = filled(batch.column("v"), width)
            distance = index.distances(v, query=False)
            pivot = distance.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), packed(v), pa.array(pivot, pa.int32()), pa.array(distance[np.arange(len(v)), pivot])],
                ["id", "v", "pivot", "distance"],
            )

    placed = stored(rows.mapInArrow(keyed, "id bigint, v binary, pivot int, distance double"), "pivots")
    # Rings of one pivot hold about equally many vectors, by quantiles of the distance.
    per_pivot = max(1, min(RINGS - 1, n // (PIVOTS * FULL)))
    cuts = placed.groupBy("pivot").agg(F.percentile_approx("distance", [i / per_pivot for i in range(per_pivot)]).alias("cuts"))
    ring = F.col("pivot") * RINGS + F.size(F.filter("cuts", lambda c: c < F.col("distance")))
    cuts = stored(cuts, "cuts")  # quantiles are approximate: they must not be taken twice
    placed = placed.join(F.broadcast(cuts), "pivot").withColumn("ring", ring.cast("int"))  # one row for each pivot
    known = placed.groupBy("ring").agg(F.min("distance"), F.max("distance"), F.count("*")).orderBy("ring").collect()
    names = np.array([r[0] for r in known])
    rings = np.array([(r[0] // RINGS, r[1], r[2]) for r in known])
    # A ring of very many vectors, as of equal ones, is dealt to several tasks.
    deals = F.create_map(*[F.lit(x) for r in known for x in (r[0], -(-r[3] // BLOCK))])
    chunks = stored(blocks(placed, deals[F.col("ring")], BLOCK), "rings")

    def homes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = filled(batch.column("v"), width)
            home = index.nearest_possible(index.distances(v, query=True), rings).argmin(1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[home], pa.int32()), batch.column("vec_id"), packed(v), pa.array(home, pa.int32())],
                ["ring", "id", "v", "home"],
            )

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = unpacked(batch.column("v"), width)
            near = index.nearest_possible(index.distances(v, query=True), rings)
            worst = np.array([-np.inf if w is None else w for w in batch.column("worst").to_pylist()])
            reach = np.sqrt(np.maximum((v.astype(float) ** 2).sum(1) + longest - 2 * worst, 0))
            within = near <= (reach * (1 + SLACK) + SLACK * np.sqrt(longest))[:, None]
            within[np.arange(len(v)), batch.column("home").to_numpy()] = False  # searched already
            for at in range(0, len(v), 256):
                row, ring = np.nonzero(within[at : at + 256])
                part = batch.slice(at, 256).take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[ring], pa.int32()), part.column("id"), part.column("v")], ["ring", "id", "v"]
                )

    dealt = F.lit(-(-n_asked // BLOCK))
    asked = stored(asked.mapInArrow(homes, "ring int, id bigint, v binary, home int"), "queries")
    nearby = stored(searched(blocks(asked, dealt, BLOCK), chunks, k, width), "hits")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    kth = nearby.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == k)
    bounded = asked.join(kth.select(F.col("query_id").alias("id"), F.col("score").alias("worst")), "id", "left")
    further = blocks(bounded.mapInArrow(others, "ring int, id bigint, v binary"), dealt, BLOCK)
    hits = nearby.unionAll(searched(further, chunks, k, width))
    best = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("query_id", "rank", "vec_id", "score")


def blocks(rows: DataFrame, deals: Column, most: int) -> DataFrame:
    """Rows (ring, id, v) gathered into blocks of up to ``most`` vectors of one ring.

    ``deals`` says among how many tasks the rows of a ring are dealt.
    """

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for ring, group in groupby(each, key=lambda row: row[0]):
            while part := list(islice(group, most)):
                values = [ring], [[r[1] for r in part]], [b"".join(r[2] for r in part)]
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(values, GATHERED)], schema=GATHERED)

    dealt = rows.select("ring", "id", "v", F.pmod(F.xxhash64("id", "v"), deals).alias("deal")).repartition("ring", "deal")
    return dealt.sortWithinPartitions("ring").drop("deal").mapInArrow(gathered, "ring int, ids array<bigint>, vs binary")


def searched(queries: DataFrame, chunks: DataFrame, k: int, width: int) -> DataFrame:
    """The best ``k`` of each block of vectors for each query that looks into its ring."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asked, qs, ids, vs in zip(*(batch.column(c) for c in ("asked", "qs", "ids", "vs"))):
                asked, ids = np.asarray(asked.values), np.asarray(ids.values)
                qs, vs = (np.frombuffer(x.as_py(), np.int64).reshape(-1, width) for x in (qs, vs))
                order = np.argsort(ids, kind="stable")
                ids, vs = ids[order], vs[order]
                for at in range(0, len(asked), 512):
                    query = asked[at : at + 512]
                    score = products(qs[at : at + 512], vs)
                    score[query[:, None] == ids] = NONE
                    top = np.argsort(-score, axis=1, kind="stable")[:, :k]
                    row, top = np.repeat(np.arange(len(query)), top.shape[1]), top.ravel()
                    found = score[row, top]
                    real = found > NONE
                    columns = [pa.array(c[real]) for c in (query[row], ids[top], found)]
                    yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    asked = queries.select("ring", F.col("ids").alias("asked"), F.col("vs").alias("qs"))
    return asked.join(chunks, "ring").mapInArrow(best, HITS)
