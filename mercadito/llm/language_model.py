"""Log-probabilities of texts by a word model with deleted interpolation.

Maximum-likelihood estimates of one word, of a word after the last one, and of a word after the last
two are mixed. How far to trust the longer history depends on how often it was seen, so there is a
weight for each order and each bucket of history counts. The weights come from expectation
maximisation on held-out counts: each training document is judged by the counts of all others.

Counting takes one exchange. Documents are dealt into chunks, compressed; a task hashes the n-grams of a chunk
and sends each range of hashes, as a sorted filter, to the task that adds up that range. The
sums come back to the chunk in the same order, so no n-gram is sent twice and no table of the
model is ever held by one process. A frequent word is one entry in each chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from mercadito.llm.decontamination import parts
from mercadito.llm.quotient_filter import build, first_of_each, packed, read, sorting, unpacked
from mercadito.llm.similar_sets import mixed
from mercadito.llm.tables import stored
from mercadito.llm.words import regrown, shrunk, words_of

CHUNK = 6_000_000  # bytes of text whose n-grams a task holds at once
SLICE = 100_000  # bytes of text that are compressed together
BUCKETS = 16  # histories seen 2**14 times or more share a weight
STEP = 0.5  # of the logarithms (base 2) in the histogram that weights are learned from
LEVELS = 128
START = np.uint64(0x51ED270B9F652295)

SENT = "bucket int, part int, chunk long, grams binary"
SUMS = "chunk long, bucket int, part int, sums binary, distinct long, total long"
EVIDENCE = pa.schema(
    [("doc_id", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())), ("n_tokens", pa.list_(pa.int64()))]
    + [("counts", pa.list_(pa.binary()))]
    + [(name, pa.list_(pa.int64())) for name in ("cells", "events")]
    + [("distinct", pa.int64()), ("total", pa.int64())]
)
SCORES = pa.schema(
    [("doc_id", pa.int64()), ("held_out", pa.bool_())]
    + [(name, pa.int64()) for name in ("n_tokens", "n_known", "train_tokens")]
    + [(name, pa.float64()) for name in ("base_score", "score")]
)


@dataclass(frozen=True)
class Plan:
    """How the work is dealt: n-grams up to ``order`` words, hashes of ``bits`` bits, 2**split ranges of them."""

    order: int
    bits: int
    split: int


def grams(hashes: np.ndarray, ends: np.ndarray, plan: Plan) -> list[np.ndarray]:
    """For each order a hash of the n-gram that ends at each token; histories begin anew with each text."""
    first = np.append(True, ends[:-1])
    out = [hashes]
    for _ in range(1, plan.order):
        history = np.append(START, out[-1][:-1])
        history[first] = START
        out.append(mixed(history * np.uint64(0xD1342543DE82EF95) + hashes))
    return [out[0]] + [keys >> np.uint64(64 - plan.bits) for keys in out[1:]]


def ranges(keys: np.ndarray, bits: int, split: int) -> np.ndarray:
    """Where each of the 2**split ranges begins in sorted keys, and the end."""
    edges = np.arange(1, 1 << split, dtype=np.uint64) << np.uint64(bits - split)
    return np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])


def deal(chunks: int):
    """Documents in compressed slices, dealt out to chunks in turn. A task that runs again deals alike."""

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = 7919 * TaskContext.get().partitionId()
        for batch in batches:
            docs = []
            for some in parts(batch, SLICE):
                out = pa.BufferOutputStream()
                with pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                    stream.write_batch(some)
                docs.append(out.getvalue().to_pybytes())
            chunk = pa.array((turn + np.arange(len(docs))) % chunks, pa.int64())
            turn += len(docs)
            yield pa.RecordBatch.from_arrays([chunk, pa.array(docs, pa.binary())], ["chunk", "docs"])

    return dealt


def documents(table: pa.Table) -> pa.Table:
    """The documents of a chunk (doc_id, held_out, text)."""
    return pa.concat_tables(pa.ipc.open_stream(raw).read_all() for raw in table["docs"].to_pylist())


def chunk_words(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token hashes of a chunk's texts, whether each token ends its text, and its text's number."""
    words = words_of(texts.cast(pa.large_binary()).to_pylist())
    return words.hashes, words.breaks, np.cumsum(words.breaks) - words.breaks


def send_grams(plan: Plan):
    """Of a chunk, each range of its n-grams with their number in training documents."""

    def sent(table: pa.Table) -> pa.Table:
        texts = documents(table)
        hashes, ends, doc = chunk_words(texts["text"])
        learned = ~np.asarray(texts["held_out"])[doc]
        rows = []
        for part, keys in enumerate(grams(hashes, ends, plan)):
            order, found = sorting(keys)
            first = first_of_each(found)
            counts, keys = np.add.reduceat(learned[order].astype(np.int64), first), found[first]
            bits = plan.bits if part else 64
            edges = ranges(keys, bits, plan.split)
            for bucket in np.flatnonzero(np.diff(edges)).tolist():
                own = slice(edges[bucket], edges[bucket + 1])
                low = keys[own] & np.uint64((1 << (bits - plan.split)) - 1)
                rows.append((bucket, part, build(low, counts[own], bits - plan.split)))
        buckets, orders, filters = zip(*rows)
        return pa.table(
            {
                "bucket": pa.array(buckets, pa.int32()),
                "part": pa.array(orders, pa.int32()),
                "chunk": pa.array([table["chunk"][0].as_py()] * len(rows), pa.int64()),
                "grams": pa.array(filters, pa.binary()),
            }
        )

    return sent


def add_up(table: pa.Table) -> pa.Table:
    """Sums over all chunks of one range of n-grams, for each chunk in the order in which it sent them."""
    filters = [read(raw) for raw in table["grams"].to_pylist()]
    order, found = sorting(np.concatenate([keys for keys, _, _ in filters]))
    counts = np.concatenate([c for _, _, c in filters])[order]
    first = first_of_each(found)
    sums = np.add.reduceat(counts, first)
    back = np.empty_like(counts)
    back[order] = np.repeat(sums, np.diff(np.append(first, len(found))))
    answers = [packed(own) for own in np.split(back, np.cumsum([len(keys) for keys, _, _ in filters])[:-1])]
    bucket, part = table["bucket"][0].as_py(), table["part"][0].as_py()
    chunks = table["chunk"].to_pylist()
    if not part:  # the number of words and of different ones, for all chunks
        chunks, answers = [*chunks, -1], [*answers, None]
    n = len(chunks)
    return pa.table(
        {
            "chunk": pa.array(chunks, pa.int64()),
            "bucket": pa.array([bucket] * n, pa.int32()),
            "part": pa.array([part] * n, pa.int32()),
            "sums": pa.array(answers, pa.binary()),
            "distinct": pa.array([None] * (n - 1) + [int((sums > 0).sum())], pa.int64()),
            "total": pa.array([None] * (n - 1) + [int(sums.sum())], pa.int64()),
        }
    )


def counted(keys: np.ndarray, doc: np.ndarray, bits: int, split: int, answers: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each token, how often its n-gram occurs in all training documents, and in its own document."""
    order, found = sorting(keys)
    first = first_of_each(found)
    edges = ranges(found[first], bits, split)
    known = [unpacked(answers[b], edges[b + 1] - edges[b]) for b in np.flatnonzero(np.diff(edges)).tolist()]
    total, own = np.empty(len(keys), np.int64), np.empty(len(keys), np.int64)
    total[order] = np.repeat(np.concatenate(known), np.diff(np.append(first, len(found))))
    text = doc[order]
    run = np.flatnonzero(np.append(True, (found[1:] != found[:-1]) | (text[1:] != text[:-1])))
    run = np.diff(np.append(run, len(found)))
    own[order] = np.repeat(run, run)
    return total, own


def estimates(counts: list[np.ndarray], first: np.ndarray, texts: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order above one, how likely each token is after its history, and the history's bucket.

    ``first`` marks the begin of each text, whose history was seen once in each of ``texts``.
    """
    for shorter, longer in zip(counts, counts[1:]):
        history = np.append(0, shorter[:-1])
        history[first] = texts
        yield longer / np.maximum(history, 1), np.minimum(np.frexp(history)[1], BUCKETS - 1)


def weigh_evidence(plan: Plan):
    """Of a chunk, the counts of all n-grams in its texts, and what it tells about the weights."""

    def evidence(table: pa.Table, sums: pa.Table) -> pa.Table:
        if not len(table):
            return _row(*[None] * 6, *(sum(filter(None, sums[name].to_pylist())) for name in ("distinct", "total")))
        texts = documents(table)
        hashes, ends, doc = chunk_words(texts["text"])
        answers: list[dict[int, bytes]] = [{} for _ in range(plan.order)]
        for bucket, part, raw in zip(*(sums[name].to_pylist() for name in ("bucket", "part", "sums"))):
            answers[part][bucket] = raw
        held_out = np.asarray(texts["held_out"])
        learned = ~held_out[doc]
        counts, others = [], []
        for part, keys in enumerate(grams(hashes, ends, plan)):
            total, own = counted(keys, doc, plan.bits if part else 64, plan.split, answers[part])
            counts.append(shrunk(total))
            others.append((total - own)[learned])
            trained = trained if part else int(total[ends][0])  # every text has one end
        cell, first = np.zeros(int(learned.sum()), np.int64), np.append(True, ends[:-1])[learned]
        for estimate, bucket in estimates(others, first, trained - 1):
            # As a ratio to the estimate for the word alone, since only ratios matter to the weights.
            ratio = np.log2(np.maximum(estimate / (others[0] + 1), 1e-30)) / STEP
            cell = (cell * BUCKETS + bucket) * LEVELS + np.where(estimate > 0, np.clip(1 - np.rint(ratio), 1, LEVELS - 1), 0).astype(np.int64)
        return _row(texts["doc_id"], held_out, np.bincount(doc), counts, *np.unique(cell, return_counts=True), None, None)

    return evidence


def _row(*values) -> pa.Table:
    return pa.table([pa.array([v.to_pylist() if isinstance(v, pa.ChunkedArray) else v], f.type) for v, f in zip(values, EVIDENCE)], schema=EVIDENCE)


def learn_weights(cells: np.ndarray, events: np.ndarray, order: int, size: int, turns: int = 200) -> np.ndarray:
    """The weight of each order above one for each bucket of histories, by expectation maximisation.

    ``cells`` are the histogram's places and ``events`` their tokens; ``size`` is the number of training
    tokens and one for each different word and the unknown.
    """
    buckets, ratios = [], []
    for _ in range(1, order):
        level, cells = cells % LEVELS, cells // LEVELS
        ratios.insert(0, np.where(level > 0, 2.0 ** ((1 - level) * STEP), 0) * size)
        buckets.insert(0, cells % BUCKETS)
        cells = cells // BUCKETS
    weights = np.full((order - 1, BUCKETS), 0.5)
    weights[:, 0] = 0  # a history that was never seen says nothing
    for _ in range(turns):
        mixed_up = [np.ones(len(events))]
        for k in range(order - 1):
            weight = weights[k][buckets[k]]
            mixed_up.append(weight * ratios[k] + (1 - weight) * mixed_up[-1])
        reached, before = events.astype(float), weights.copy()
        for k in reversed(range(order - 1)):
            share = weights[k][buckets[k]] * ratios[k] / mixed_up[k + 1]
            hits = np.bincount(buckets[k], reached * share, BUCKETS)
            weights[k] = hits / np.maximum(np.bincount(buckets[k], reached, BUCKETS), 1e-9)
            reached = reached * (1 - share)
        weights = np.minimum(weights, 0.9999)  # so that a new word is never impossible
        if np.abs(weights - before).max() < 1e-6:
            break
    return weights


def score_texts(docs: DataFrame, held_out: Column, order: int = 3) -> DataFrame:
    """Log-probabilities (base 10) of every text of ``docs`` (doc_id, text) under a model of the others.

    The model learns from the documents that aren't ``held_out``. Returns doc_id, held_out, n_tokens
    (words and one end), n_known (tokens seen in training), train_tokens, base_score (single words, each
    count raised by one) and score (the whole model). Texts are compared with A-Z in lower case and
    split at white space; null and empty texts hold the end alone. Repeated rows are texts of their own;
    a null ``held_out`` counts as false. Other columns are ignored.

    Words and n-grams are told apart by hashes: of 64 bits for words, and for longer n-grams of as many
    bits as keep the chance that an unseen one is taken for a seen one below one in 100,000.
    """
    text = F.coalesce("text", F.lit("")).alias("text")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), text)
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)) + F.count("*")).first()[0]
    plan = Plan(order, bits=min(size.bit_length() + 14, 64), split=max(size // CHUNK, 1).bit_length())
    dealt = docs.mapInArrow(deal(size // CHUNK + 1), "chunk long, docs binary").groupBy("chunk")
    sums = dealt.applyInArrow(send_grams(plan), SENT).groupBy("bucket", "part").applyInArrow(add_up, SUMS)
    evidence = dealt.cogroup(sums.groupBy("chunk")).applyInArrow(weigh_evidence(plan), from_arrow_schema(EVIDENCE))
    evidence = stored(evidence, "evidence")

    distinct, total = evidence.agg(F.sum("distinct"), F.sum("total")).first()
    events = evidence.where("cells is not null").select(F.explode(F.arrays_zip("cells", "events")).alias("e"))
    events = events.groupBy("e.cells").agg(F.sum("e.events").alias("n")).toPandas()
    known = (total or 0) + (distinct or 0) + 1
    weights = learn_weights(events["cells"].to_numpy(np.int64), events["n"].to_numpy(np.int64), order, known)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_id, out, sizes, raw in (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))):
            counts = [regrown(part) for part in raw]
            begins = np.cumsum([0, *sizes[:-1]])
            first = np.zeros(len(counts[0]), bool)
            first[begins] = True
            base = (counts[0] + 1) / known
            likely = base
            for own, (estimate, bucket) in zip(weights, estimates(counts, first, int(counts[0][sizes[0] - 1]))):
                likely = own[bucket] * estimate + (1 - own[bucket]) * likely
            seen = np.add.reduceat(counts[0] > 0, begins, dtype=np.int64)
            logs = [np.add.reduceat(np.log10(p), begins) for p in (base, likely)]
            columns = doc_id, out, sizes, seen, np.full(len(sizes), total), *logs
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, SCORES)], schema=SCORES)

    texts = evidence.where("doc_id is not null").select("doc_id", "held_out", "n_tokens", "counts")
    return texts.mapInArrow(scored, from_arrow_schema(SCORES))
