"""The word model against plain counting, and its filters against what went in."""

from __future__ import annotations

import re
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

import mercadito.llm.language_model as language_model
from mercadito.llm.language_model import score_texts
from mercadito.llm.quotient_filter import build, read, sorting


def tokens(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def corpus() -> list[tuple[int, str | None]]:
    """Made-up texts in which words prefer certain successors, and odd ones."""
    r = np.random.default_rng(3)
    follow = r.integers(0, 300, (300, 4))
    texts: list[str | None] = [None, "", "  \n", "One ONE one É é", "\x00 \x1f a\xa0b", "long" * 5000 + " end"]
    for _ in range(500):
        word, words = int(r.integers(300)), []
        for _ in range(int(r.integers(1, 120))):
            word = int(r.choice(follow[word])) if r.random() < 0.9 else int(r.integers(300))
            words.append(f"w{word}" if r.random() < 0.5 else f"W{word}")
        texts.append(" ".join(words))
    return list(enumerate(texts))


@pytest.mark.parametrize("chunk", [6_000_000, 5_000])
def test_counts_and_scores(spark: SparkSession, monkeypatch, chunk: int) -> None:
    monkeypatch.setattr(language_model, "CHUNK", chunk)
    docs = corpus()
    table = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id int, text string, chunk int").repartition(4)
    rows = {r.doc_id: r for r in score_texts(table, F.col("doc_id") % 5 == 2).collect()}
    counts = Counter(w for d, t in docs if d % 5 != 2 for w in tokens(t))
    total = sum(counts.values())
    assert len(rows) == len(docs)
    for doc, text in docs:
        row, words = rows[doc], tokens(text)
        base = sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (row.held_out, row.n_tokens, row.train_tokens) == (doc % 5 == 2, len(words), total)
        assert row.n_known == sum(counts[w] > 0 for w in words)
        assert row.base_score == pytest.approx(base, abs=1e-6)
    # Histories help on texts that the model has not seen.
    out = [r for r in rows.values() if r.held_out]
    gain = (sum(r.score for r in out) - sum(r.base_score for r in out)) / sum(r.n_tokens for r in out)
    assert gain > 0.9  # of log10(300 / 4) = 1.9 for words that follow the rule


def test_scores_mix_the_estimates(spark: SparkSession, monkeypatch) -> None:
    """With given weights, every score equals one from plain counts."""
    weights = np.tile([[0.3], [0.6]], language_model.BUCKETS)
    weights[:, 0], weights[:, 1] = 0, 0.1
    monkeypatch.setattr(language_model, "learn_weights", lambda *_: weights)
    docs = corpus()
    table = spark.createDataFrame(docs, "doc_id int, text string")
    rows = {r.doc_id: r.score for r in score_texts(table, F.col("doc_id") % 5 == 2).collect()}
    grams: list[Counter] = [Counter(), Counter(), Counter()]
    histories: list[Counter] = [Counter(), Counter()]
    runs = lambda text: zip(["", ""] + tokens(text), [""] + tokens(text), tokens(text))
    for doc, text in docs:
        if doc % 5 != 2:
            for u, v, w in runs(text):
                grams[0][w] += 1
                grams[1][v, w] += 1
                grams[2][u, v, w] += 1
                histories[0][v] += 1
                histories[1][u, v] += 1
    size = sum(grams[0].values()) + len(grams[0]) + 1
    for doc, text in docs:
        score = 0.0
        for u, v, w in runs(text):
            p = (grams[0][w] + 1) / size
            for k, (gram, history) in enumerate((((v, w), v), ((u, v, w), (u, v)))):
                n = histories[k][history]
                weight = weights[k][min(n.bit_length(), language_model.BUCKETS - 1)]
                p = weight * grams[k + 1][gram] / max(n, 1) + (1 - weight) * p
            score += log10(p)
        assert rows[doc] == pytest.approx(score, rel=1e-9)


def test_empty_table_and_repeated_rows(spark: SparkSession) -> None:
    docs = spark.createDataFrame([(1, "a b")] * 3 + [(None, "a")], "doc_id long, text string")
    assert score_texts(docs, F.lit(None).cast("boolean")).count() == 4
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0
    assert {r.n_known for r in score_texts(docs, F.lit(True)).collect()} == {0}


def test_filters_keep_everything() -> None:
    r = np.random.default_rng(1)
    for n, bits in ((0, 40), (1, 64), (1000, 10), (5000, 33), (70_000, 64)):
        keys = np.unique(r.integers(0, 2**bits - 1, n, np.uint64, endpoint=True)) if n != 1000 else np.arange(1000, dtype=np.uint64)
        counts = np.where(r.random(len(keys)) < 0.01, r.integers(1, 2**40, len(keys)), 1)
        rest = r.integers(0, 2**13, len(keys), np.uint64)
        for found, put in zip(read(build(keys, counts, bits, rest, 13)), (keys, rest, counts)):
            assert (found == put).all()
        assert n < 5000 or len(build(keys, np.ones(len(keys), int), bits)) < len(keys) * (bits - np.log2(n) + 19) / 8
    keys = r.integers(0, 50, 1000, np.uint64)
    assert (sorting(keys)[0] == np.argsort(keys, kind="stable")).all()
