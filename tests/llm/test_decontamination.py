"""Benchmark passages are found with edits, at any place, against a plain edit distance."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from mercadito.llm.decontamination import find_passages

WORDS = "river stone amber quiet lantern orchard velvet thunder maple cinder harbor whisper copper meadow ember".split()


def prose(r: random.Random, n: int) -> str:
    return " ".join(r.choice(WORDS) + str(r.randrange(99)) for _ in range(n))


def edited(r: random.Random, text: str, edits: int) -> str:
    chars = list(text)
    for _ in range(edits):
        at = r.randrange(len(chars))
        chars[at : at + r.randrange(2)] = r.choice(["", "q"]) if r.random() < 0.8 else "zz"[:1]
    return "".join(chars)


def least_edits(passage: str, text: str) -> int:
    """Edit distance of the passage to the nearest part of the text, cell by cell."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(passage, 1):
        old, row = row, [i]
        for k, t in enumerate(text, 1):
            row.append(min(old[k - 1] + (c != t), old[k] + 1, row[-1] + 1))
    return min(row)


def test_matches_a_plain_edit_distance(spark: SparkSession) -> None:
    r = random.Random(7)
    items = [(k, prose(r, 12 + k)) for k in range(6)]
    docs = []
    for k in range(60):
        item = items[k % 6][1]
        middle = edited(r, item, r.randrange(10)) if k % 5 else prose(r, 10)
        docs.append((k, f"{prose(r, r.randrange(20))} {middle} {prose(r, r.randrange(20))}".strip()))
    docs += [(60, items[0][1]), (61, items[1][1][1:]), (62, f"{items[2][1]} {items[2][1]}"), (63, items[3][1].upper().replace(" ", "\n"))]
    expected = {(d, i) for d, text in docs for i, p in items if least_edits(p.lower(), " ".join(text.lower().split())) <= len(p) // 20}
    table = spark.createDataFrame(docs, "doc_id int, text string")
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    found = find_passages(table, benchmark, share=0.05).collect()
    assert {(f.doc_id, f.item_id) for f in found} == expected
    whole = next(f for f in found if (f.doc_id, f.item_id) == (60, 0))
    assert (whole.begin, whole.end, whole.edits) == (0, len(items[0][1]), 0)
    # In several blocks the result is the same.
    assert sorted(find_passages(table, benchmark, share=0.05, block=150).collect()) == sorted(found)


def test_one_block_at_a_time(spark: SparkSession, monkeypatch) -> None:
    r = random.Random(3)
    items = [(k, prose(r, 10 + 30 * (k == 4))) for k in range(9)]
    benchmark = spark.createDataFrame(items, "item_id int, text string").repartition(3)
    docs = spark.createDataFrame(items, "doc_id int, text string")
    context, made = spark.sparkContext, []
    ship = context.broadcast

    def shipped(value):
        assert not any(earlier._jbroadcast.isValid() for earlier in made)
        made.append(ship(value))
        return made[-1]

    monkeypatch.setattr(context, "broadcast", shipped)
    found = find_passages(docs, benchmark, block=150).collect()
    assert len(made) > 3 and sorted((f.doc_id, f.item_id) for f in found) == [(k, k) for k in range(9)]


def test_letters_of_any_alphabet_in_capitals(spark: SparkSession) -> None:
    passages = ["él pidió más café según cuánto costó allá", "où était l'été où tu as rêvé à côté", "ο δρόμος της πόλης είναι μακρύς"]
    before = "ÑÇ İ ẞ "  # some of these letters take more or fewer bytes in lower case
    docs = spark.createDataFrame([(k, before + p.upper() + " É") for k, p in enumerate(passages)], "doc_id int, text string")
    benchmark = spark.createDataFrame(list(enumerate(passages)), "item_id int, text string")
    expected = [(k, k, len(before), len(before + p), 0) for k, p in enumerate(passages)]
    assert sorted(tuple(r) for r in find_passages(docs, benchmark).collect()) == expected
    capitals = benchmark.select("item_id", F.upper("text").alias("text"))
    assert sorted(tuple(r) for r in find_passages(docs, capitals).collect()) == expected


def test_texts_that_are_not_utf8(spark: SparkSession) -> None:
    # Deliberately broken bytes, made up for the test.
    docs = spark.sql("select 1 doc_id, cast(concat(x'ff', cast('A PASSAGE THAT IS LONG ENOUGH' as binary)) as string) text")
    benchmark = spark.createDataFrame([(5, "a passage that is long enough")], "item_id int, text string")
    assert [tuple(r) for r in find_passages(docs, benchmark).collect()] == [(1, 5, 1, 30, 0)]


def test_short_passages(spark: SparkSession) -> None:
    """Every passage of three bytes or more, and every edit that its length allows."""
    r = random.Random(9)
    passages = ["cat", "qu ick", "elevenchars", "twelve chars", "nineteen characters", "exactly twenty chars", "three and twenty bytes.", "a common one in them all"]
    docs = [prose(r, 8) + " " + edited(r, p, k % 3) + " " + prose(r, 3) for k in range(12) for p in passages] + passages
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id int, text string")
    benchmark = spark.createDataFrame(list(enumerate(passages)), "item_id int, text string")
    expected = {(d, i) for d, text in enumerate(docs) for i, p in enumerate(passages) if least_edits(p, text) <= len(p) // 20}
    assert {(f.doc_id, f.item_id) for f in find_passages(table, benchmark).collect()} == expected


def test_ruled_lines(spark: SparkSession) -> None:
    """Passages that share a ruled line, or are nothing else, against a document of a million dashes."""
    r = random.Random(2)
    items = [(k, f"{prose(r, 6)} {'-' * 80} {prose(r, 6)}") for k in range(200)] + [(200, "-" * 80)]
    docs = [(0, "-" * 1_000_000), (1, f"{'-' * 3000} {edited(r, items[7][1], 4)} {'-' * 3000}"), (2, prose(r, 40))]
    benchmark = spark.createDataFrame(items, "item_id int, text string").coalesce(1)
    found = find_passages(spark.createDataFrame(docs, "doc_id int, text string"), benchmark)
    assert {tuple(f) for f in found.select("doc_id", "item_id").distinct().collect()} == {(0, 200), (1, 7), (1, 200)}


@pytest.mark.parametrize("texts", [[None, "", "so"], []])
def test_odd_tables(spark: SparkSession, texts: list[str | None]) -> None:
    rows = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id int, text string, item_id int")
    items = rows.select("item_id", "text")
    passage = spark.createDataFrame([(5, "a passage that is long enough")], "item_id int, text string")
    assert find_passages(rows, items).count() == find_passages(rows, passage).count() == 0
