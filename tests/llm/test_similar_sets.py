"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import random

from pyspark.sql import SparkSession

import mercadito.llm.similar_sets as similar_sets
from mercadito.llm.similar_sets import shingles, similar_documents


def brute_force(docs: list[tuple[int, str | None]], similarity: float) -> set[tuple[int, int, int]]:
    """Class and links of every document from plain Python sets of word tuples."""
    sets = {}
    for doc, text in docs:
        words = (text or "").lower().split()
        sets[doc] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    links = {a: {b for b in sets if b != a and sets[a] and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b])} for a in sets}
    out = set()
    for doc in sets:
        seen, todo = {doc}, [doc]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        out.add((doc, min(seen), len(links[doc])))
    return out


def corpus() -> list[tuple[int, str | None]]:
    """Made-up texts: near copies by a few changed words, exact copies, shared passages, odd texts."""
    r = random.Random(11)
    word = lambda: f"w{r.randrange(5000)}"
    texts: list[str | None] = [None, "", " \n", "one", "One", "one two", "x" * 5000, "a b c d e", "a b c d e f"]
    for _ in range(40):
        base = [word() for _ in range(r.randrange(5, 400))]
        texts.append(" ".join(base))
        for _ in range(r.randrange(4)):
            copy = list(base)
            for _ in range(r.randrange(0, 1 + len(base) // 25)):
                copy[r.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    crowd = [word() for _ in range(200)]
    for _ in range(60):
        crowd[r.randrange(200)] = word()  # each differs a little from the last, the first and last much
        texts.append("  ".join(crowd))
    r.shuffle(texts)
    return list(enumerate(texts))


def test_matches_all_pairs(spark: SparkSession, monkeypatch) -> None:
    docs = corpus()
    table = spark.createDataFrame([(d, t, d) for d, t in docs], "doc_id int, text string, component int").repartition(3)
    expected = brute_force(docs, 0.8)
    assert {tuple(r) for r in similar_documents(table, recall=0.99999).collect()} == expected
    monkeypatch.setattr(similar_sets, "BLOCK", 7)  # components of several blocks
    assert {tuple(r) for r in similar_documents(table, recall=0.99999).collect()} == expected


def test_near_copies_at_the_default_recall(spark: SparkSession) -> None:
    """Pairs just above the threshold, and a crowd of near copies that leaves few links to follow."""
    r = random.Random(4)
    docs: list[tuple[int, str]] = []
    for pair in range(300):
        words = [f"w{r.randrange(10**6)}" for _ in range(104)]
        docs.append((2 * pair, " ".join(words)))
        words[50], words[-1] = "changed", "changed"  # 6 of 100 five-word grams differ: 94 / 106
        docs.append((2 * pair + 1, " ".join(words)))
    crowd = [f"c{k}" for k in range(300)]
    for k in range(700):
        docs.append((1000 + k, " ".join([*crowd, f"own{k}"])))
    rows = {row.doc_id: (row.class_id, row.n_links) for row in similar_documents(spark.createDataFrame(docs, "doc_id int, text string")).collect()}
    assert all(rows[doc] == (doc // 2 * 2, 1) for doc in range(600))
    assert all(rows[1000 + k] == (1000, 699) for k in range(700))


def test_repeated_ids_and_rows(spark: SparkSession) -> None:
    one, two = "a b c d e f g h i j", "k l m n o p q r s t"
    docs = [(1, one), (1, one), (1, two), (2, two), (3, one + " x"), (None, "u v w x y z")]
    rows = similar_documents(spark.createDataFrame(docs, "doc_id int, text string")).collect()
    assert sorted(tuple(r) for r in rows if r.doc_id) == [(1, 1, 1), (1, 1, 2), (1, 1, 2), (2, 1, 1), (3, 1, 2)]
    assert [tuple(r) for r in rows if not r.doc_id] == [(None, None, 0)]


def test_empty_table(spark: SparkSession) -> None:
    assert similar_documents(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def test_shingles_of_long_texts() -> None:
    assert len(shingles("a b " * 500_000, 5)) == 2
    assert len(shingles("é\tÉ\nx y Z z", 5)) == 2
