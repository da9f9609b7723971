"""A quality classifier: gradient-boosted trees over statistics of a document's text.

The trees are grown on histograms of binned statistics and kept as flat arrays, one row per
tree in heap order, so that a batch of documents walks all trees with a few numpy look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Classes of bytes whose shares are statistics; any other ASCII byte falls into the last class.
BYTE_CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b"\t\r", b".", b","]
BYTE_CLASSES += [b"!?", b"'\"`", b"()[]{}<>", b"|/\\_", b"*#$%&@^~+=", b"-:;", bytes(range(128, 256))]
CLASS_OF = np.full(256, len(BYTE_CLASSES), np.int64)
for _k, _bytes in enumerate(BYTE_CLASSES):
    CLASS_OF[list(_bytes)] = _k
N_CLASSES = len(BYTE_CLASSES) + 1
N_STATISTICS = N_CLASSES + 7


def statistics(texts: list[str | None]) -> np.ndarray:
    """A row of statistics for each whole text; a null text counts as empty.

    Shares of the byte classes, size, words, mean word length, distinct words, distinct lines,
    words written in capitals, and words that end in a symbol.
    """
    out = np.zeros((len(texts), N_STATISTICS))
    for row, text in zip(out, texts):
        if not text:
            continue
        raw = np.frombuffer(text.encode(), np.uint8)
        # In blocks, so that a very long text needs no large temporary arrays.
        for at in range(0, len(raw), 1 << 20):
            row[:N_CLASSES] += np.bincount(CLASS_OF[raw[at : at + (1 << 20)]], minlength=N_CLASSES)
        row[:N_CLASSES] /= len(raw)
        words, lines = text.split(), text.split("\n")
        n = max(len(words), 1)
        distinct = set(words)
        row[N_CLASSES:] = (
            np.log1p(len(raw)),
            np.log1p(len(words)),
            sum(map(len, words)) / n,
            len(distinct) / n,
            len(set(lines)) / len(lines),
            sum(map(str.isupper, distinct)) / max(len(distinct), 1),
            sum(not w[-1].isalnum() for w in distinct) / max(len(distinct), 1),
        )
    return out


@dataclass(frozen=True)
class Trees:
    """Boosted trees in flat arrays; the children of node i are nodes 2i + 1 and 2i + 2."""

    prior: float
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray
    value: np.ndarray  # trees x leaves

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total, inner = np.full(len(x), self.prior), self.feature.shape[1]
        rows = np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            while inner and node[:1].size and node[0] < inner:  # all rows are at the same depth
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(
    x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15, penalty: float = 1.0
) -> Trees:
    """Fit to rows ``x`` and labels ``y`` (0 or 1); with one class or no rows, the share of label 1.

    Every level of a tree takes gradient sums per node, statistic and bin, and splits each node
    where the loss falls most.
    """
    share = (y.sum() + 0.5) / (len(y) + 1)
    prior, inner, n_features = float(np.log(share / (1 - share))), 2**depth - 1, x.shape[1]
    feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    value = np.zeros((trees, inner + 1))
    if len(y) == 0 or y.min() == y.max():
        return Trees(prior, feature, threshold, value)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    codes = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, x.T)], 1)
    cells = codes + np.arange(n_features) * bins
    total = np.full(len(y), prior)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, curve = p - y, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            width, first = 2**level, 2**level - 1
            at = ((node - first)[:, None] * (n_features * bins) + cells).ravel()
            shape = (width, n_features, bins)
            g, h = (
                np.bincount(at, np.repeat(w, n_features), width * n_features * bins).reshape(shape).cumsum(2)
                for w in (gradient, curve)
            )
            whole_g, whole_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + penalty) + (whole_g - g) ** 2 / (whole_h - h + penalty) - whole_g**2 / (whole_h + penalty)
            gain[(h < 1) | (whole_h - h < 1)] = 0
            best = gain.reshape(width, -1).argmax(1)
            for k, cell in enumerate(best):
                f, cut = divmod(int(cell), bins)
                if gain[k, f, cut] > 1e-9 and cut < len(edges[f]):
                    feature[t, first + k], threshold[t, first + k] = f, edges[f][cut]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[t, node]] > threshold[t, node])
        leaf = node - inner
        g, h = (np.bincount(leaf, w, inner + 1) for w in (gradient, curve))
        value[t] = -rate * g / (h + penalty)
        total += value[t][leaf]
    return Trees(prior, feature, threshold, value)


def train(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> Trees:
    """Fit the classifier to documents (doc_id, text) with labels (doc_id, quality).

    At most ``sample`` labelled documents are used, those with the lowest hashed ids. Only their
    statistics reach the driver. Null labels are left out.
    """
    chosen = labels.where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample)
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most `sample` short rows

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = statistics(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id").cast(pa.int64()), "y": batch.column("quality"), "x": list(rows)}
            )

    rows = known.mapInArrow(measured, "doc_id bigint, y double, x array<double>").toPandas()
    rows = rows.assign(key=rows.x.map(tuple)).sort_values(["doc_id", "y", "key"])
    return fit_trees(np.array(rows.x.tolist()).reshape(-1, N_STATISTICS), rows.y.to_numpy(float))


def quality_score(text: Column, trees: Trees) -> Column:
    """The probability from 0 to 1 that a whole text is of good quality; null counts as empty."""

    @F.arrow_udf("double")
    def score(batch: pa.Array) -> pa.Array:
        return pa.array(trees.score(statistics(batch.to_pylist())), pa.float64())

    return score(text)


def score_quality(docs: DataFrame, trees: Trees, text: str = "text") -> DataFrame:
    """Add ``score``, the quality score of each document's text, or replace a column of that name."""
    return docs.withColumn("score", quality_score(F.col(text), trees))
