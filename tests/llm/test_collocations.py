"""Phrases against plain counting of every phrase."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import SparkSession

import mercadito.llm.collocations as module
from mercadito.llm.collocations import Packing, collocations


def plain(docs: list[tuple], top: int, least: int) -> set[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, text in docs:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    out = set()
    for lang, f in counts.items():
        n = sum(c for words, c in f.items() if len(words) == 1)
        rows, around = [], Counter()
        for words, a in f.items():
            for size in range(2, len(words)):
                for k in range(len(words) - size + 1):
                    around[words[k : k + size]] = max(around[words[k : k + size]], a)
        for words, a in f.items():
            if len(words) > 1 and a >= least and 100 * around[words] < 80 * a:
                score, _, l, r = min((2_000_000 * a // (f[words[:k]] + f[words[k:]]), k, f[words[:k]], f[words[k:]]) for k in range(1, len(words)))
                rows.append((-score, -a, " ".join(words).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return out


def corpus() -> list[tuple]:
    """Made-up texts of few words, with set phrases, and odd ones."""
    r = np.random.default_rng(2)
    phrases = ["in spite of", "New York", "as soon as possible", "a\tb", "é É", "x,y", "one. two"]
    docs: list[tuple] = [(None, None), ("en", ""), ("en", " \n"), (None, "lone words " * 40), ("fr", "z" * 9000)]
    for _ in range(300):
        words = [str(r.choice(phrases)) if r.random() < 0.2 else f"w{int(r.zipf(1.5)) % 40}" for _ in range(int(r.integers(1, 80)))]
        docs.append((str(r.choice(["en", "de"])), " ".join(w + str(r.choice(["", "", "", ",", "\n", "!"])) for w in words)))
    return docs


@pytest.mark.parametrize(("chunk", "shard", "top"), [(12_000_000, 1_000_000, 2000), (3_000, 50, 20)])
def test_matches_plain_counts(spark: SparkSession, monkeypatch, chunk: int, shard: int, top: int) -> None:
    monkeypatch.setattr(module, "CHUNK", chunk)
    monkeypatch.setattr(module, "SHARD", shard)
    table = spark.createDataFrame([(*row, 1) for row in corpus()], "lang string, text string, id int").repartition(3)
    assert {tuple(r) for r in collocations(table, top=top, least=10).collect()} == plain(corpus(), top, 10)


def test_no_phrases(spark: SparkSession) -> None:
    table = spark.createDataFrame([("en", "a b c")], "lang string, text string")
    assert collocations(table).count() == 0
    assert collocations(table.limit(0)).count() == 0


@pytest.mark.parametrize("id_bits", [1, 9, 16, 17, 25, 32])
def test_packing_can_be_undone(id_bits: int) -> None:
    r = np.random.default_rng(id_bits)
    for length in (2, 3, 4):
        ids = r.integers(1, 2**id_bits, (length, 500))
        packing = Packing(length, id_bits)
        keys, rests = packing.pack(list(ids))
        assert (packing.unpack(keys, rests) == ids.T).all()
        assert packing.bits == 64 or int(keys.max()) < 2**packing.bits
