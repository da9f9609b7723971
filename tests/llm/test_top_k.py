"""The index search against all inner products."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import SparkSession

from mercadito.llm.top_k import top_inner_products

SCHEMA = "vec_id bigint, embedding array<float>, score string"


def test_matches_all_products(spark: SparkSession) -> None:
    r = random.Random(5)
    rows = [(i, [float(np.float32(r.gauss(i % 7 / 9, 0.2))) for _ in range(8)], "old") for i in range(900)]
    rows += [(i, rows[3][1], "copy") for i in range(900, 1300)]  # many equal vectors: ties
    rows += [(1300, None, ""), (1350, [1.0, None], ""), (1400, [math.nan] * 8, ""), (1450, [math.inf] * 8, ""), (1500, [0.0] * 8, "")]
    table = spark.createDataFrame(rows, SCHEMA)
    usable = {i: np.floor(256 * np.array(v)).astype(int) for i, v, _ in rows if v and None not in v and np.isfinite(v).all()}
    expected = set()
    for q in (i for i in usable if i % 50 == 0):
        best = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:5]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(x) for x in top_inner_products(table, table.where("vec_id % 50 = 0")).collect()} == expected


def test_few_vectors(spark: SparkSession) -> None:
    table = spark.createDataFrame([(0, [1.0], ""), (50, [-0.001], ""), (7, [], "")], SCHEMA)
    found = sorted(tuple(x) for x in top_inner_products(table, table.where("vec_id % 50 = 0")).collect())
    assert found == [(0, 1, 7, 0), (0, 2, 50, -256), (50, 1, 7, 0), (50, 2, 0, -256)]
    assert top_inner_products(table.where("false"), table).count() == 0


def test_a_repeated_query_is_answered_once(spark: SparkSession) -> None:
    rows = [(i, [i / 10, 1.0], "") for i in range(9)] + [(50, [1.0, 1.0], "")] * 2 + [(50, [2.0, -1.0], "another vector")]
    table = spark.createDataFrame(rows, SCHEMA)
    found = sorted(tuple(x)[:3] for x in top_inner_products(table, table.where("vec_id = 50")).collect())
    assert found == [(50, rank, 9 - rank) for rank in range(1, 6)]
