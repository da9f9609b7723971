"""Removal of repeated passages against a look-up of every span in a dictionary."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import SparkSession

import mercadito.llm.repeats as repeats
from mercadito.llm.repeats import SPAN, remove_repeats


def brute_force(texts: list[tuple[int, str | None]]) -> set[tuple]:
    seen, out = set(), set()
    for doc, text in sorted(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - SPAN + 1):
            span = data[k : k + SPAN]
            if span in seen:
                gone[k : k + SPAN] = b"\1" * SPAN
            seen.add(span)
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.add((doc, len(data), sum(gone), runs, hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest()))
    return out


def corpus() -> list[tuple[int, str | None]]:
    """Made-up texts with copies, edited copies, shared and repeated passages, and odd texts."""
    r = random.Random(2)
    prose = lambda n: " ".join(r.choice("the of añd ruñning house tree over light under seven".split()) + str(r.randrange(9)) for _ in range(n))
    line, passage = prose(18), prose(60)
    texts: list[str | None] = [None, "", "short", line, "x" * 99, "x" * 100, "y" * 101, "ab" * 300, passage]
    for k in range(40):
        text = f"{prose(r.randrange(5, 90))} {r.choice([line, passage, passage[k : k + 103], ''])} {prose(r.randrange(60))}"
        texts.append(text)
        if k % 3 == 0:
            at = r.randrange(len(text))
            texts += [text, text[:at] + "#" + text[at + r.randrange(3) :], text + text]
    r.shuffle(texts)
    return [(7 * k - 20, t) for k, t in enumerate(texts)]


@pytest.mark.parametrize("part", [1 << 19, 150])
def test_matches_every_span(spark: SparkSession, monkeypatch, part: int) -> None:
    monkeypatch.setattr(repeats, "PART", part)
    texts = corpus()
    table = spark.createDataFrame([(d, t, "old") for d, t in texts], "doc_id int, text string, row string").repartition(4)
    assert {tuple(x) for x in remove_repeats(table).collect()} == brute_force(texts)


def test_repeated_ids_and_empty_table(spark: SparkSession) -> None:
    table = spark.createDataFrame([(1, "z1 " * 50 + "q" * 120), (1, "q" * 120), (None, "q" * 120)], "doc_id int, text string")
    rows = remove_repeats(table).collect()
    # Spans in a run begin earlier too, except for the run's first period: "z1 " and "q".
    assert len(rows) == 3 and sum(x.n_bytes - x.n_removed for x in rows) == 3 + 1
    assert remove_repeats(table.where("false")).count() == 0
