"""Phrases of two to four words that belong together, by exact counts over all texts of a language.

Frequent words get ids, and a phrase is packed into one number from the ids of its words. Numbers
are permuted by a keyed Feistel network, which spreads them evenly and can be undone, and counted in
quotient filters: a task builds one for each range of numbers, and the filters of a range are merged
where they meet. No phrase is lost or confused with another, and frequent ones are read back from
the merged filters by undoing the permutation.

A phrase is no more frequent than its parts, so words below the least count take no part, and all
counts that a frequent phrase is judged by are among those of the frequent ones.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercadito.llm.quotient_filter import build, first_of_each, read, sorting
from mercadito.llm.similar_sets import mixed
from mercadito.llm.tables import numbered, stored
from mercadito.llm.words import regrown, shrunk, words_of

CHUNK = 12_000_000  # bytes of text of one language that a task holds at once
SHARD = 1_000_000  # words of the corpus for each range of numbers
BREAKS = b".,;:!?\n\x0b\x0c\r"
LONGEST = 4
KEYS = mixed(np.arange(1, 5, dtype=np.uint64))
STREAMS = pa.schema(
    [("chunk", pa.int64()), ("lang", pa.string()), ("words", pa.list_(pa.string())), ("n", pa.list_(pa.int64()))]
    + [("total", pa.int64()), ("stream", pa.binary())]
)


class Packing:
    """Phrases of ``length`` words with ids of ``id_bits`` bits as numbers of two halves, permuted."""

    def __init__(self, length: int, id_bits: int) -> None:
        self.length, self.id_bits, self.inner = length, id_bits, (length + 1) // 2
        self.half = np.uint64(self.inner * id_bits)  # 64 at most, as ids have 32 bits at most
        self.mask = np.uint64((1 << int(self.half)) - 1)
        self.bits = min(2 * int(self.half), 64)
        #: Bits beyond the 64 of a key.
        self.rest_bits = 2 * int(self.half) - self.bits

    def pack(self, ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Keys and the bits beyond them, of phrases given by the ids of their first words, second words and so on."""
        halves = []
        for words in (ids[: self.inner], ids[self.inner :]):
            half = np.zeros(len(ids[0]), np.uint64)
            for k in range(self.inner):
                half = half << np.uint64(self.id_bits) | (words[k].astype(np.uint64) if k < len(words) else np.uint64(0))
            halves.append(half)
        left, right = halves
        for key in KEYS:
            left, right = right, left ^ (mixed(right + key) & self.mask)
        rest = np.uint64(self.rest_bits)
        return left << (self.half - rest) | right >> rest, right & np.uint64((1 << self.rest_bits) - 1)

    def unpack(self, keys: np.ndarray, rests: np.ndarray) -> np.ndarray:
        """The word ids of each phrase, a row for each."""
        rest = np.uint64(self.rest_bits)
        left, right = keys >> (self.half - rest), (keys << rest | rests) & self.mask
        for key in KEYS[::-1]:
            left, right = right ^ (mixed(left + key) & self.mask), left
        one = np.uint64((1 << self.id_bits) - 1)
        shifts = [np.uint64(self.id_bits * k) for k in reversed(range(self.inner))]
        return np.stack([half >> s & one for half in (left, right) for s in shifts], 1)[:, : self.length].astype(np.int64)


def added_up(keys: np.ndarray, rests: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different phrases in ascending order, with the sum of their counts."""
    order, found = sorting(keys)
    rest = rests[order]
    if ((found[1:] == found[:-1]) & (rest[1:] != rest[:-1])).any():
        order = np.lexsort((rests, keys))
        found, rest = keys[order], rests[order]
    first = np.union1d(first_of_each(found), np.flatnonzero(rest[1:] != rest[:-1]) + 1) if rest.any() else first_of_each(found)
    return found[first], rest[first], np.add.reduceat(counts[order], first) if len(first) else counts


def word_streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts by language in chunks: the different words of each, their counts, and its text as numbers of them."""
    texts, sizes = defaultdict(list), defaultdict(int)
    chunk = TaskContext.get().partitionId() << 32

    def flushed(lang: str) -> pa.RecordBatch:
        nonlocal chunk
        chunk += 1
        sizes.pop(lang)
        words = words_of(texts.pop(lang), BREAKS)
        inside = np.flatnonzero(~words.breaks)
        order, found = sorting(words.hashes[inside])
        first = first_of_each(found)
        counts = np.diff(np.append(first, len(found)))
        stream = np.zeros(len(words.hashes), np.int64)
        stream[inside[order]] = np.repeat(np.arange(1, len(first) + 1), counts)
        row = (chunk, lang, words.strings(inside[order[first]]), counts, len(inside), shrunk(stream))
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, STREAMS)], schema=STREAMS)

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.large_binary()).to_pylist()):
            texts[lang].append(text)
            sizes[lang] += len(text) + 1
            if sizes[lang] >= CHUNK:
                yield flushed(lang)
    for lang in list(texts):
        yield flushed(lang)


def send_phrases(id_bits: int, split: int):
    """Of a chunk, a filter of the phrases of each length in each range of numbers."""

    def sent(streams: pa.Table, ids: pa.Table) -> pa.Table:
        rows = []
        for stream in streams["stream"].to_pylist():
            stream = regrown(stream)
            known = np.zeros(int(stream.max(initial=0)) + 1, np.int64)
            known[np.asarray(ids["word"])] = np.asarray(ids["id"])
            stream = known[stream]
            whole = stream > 0
            for length in range(2, LONGEST + 1):
                whole = whole[:-1] & (stream[length - 1 :] > 0)
                at = np.flatnonzero(whole)
                packing = Packing(length, id_bits)
                keys, rests, counts = added_up(*packing.pack([stream[at + k] for k in range(length)]), np.ones(len(at), np.int64))
                low = max(packing.bits - split, 0)
                edges = np.searchsorted(keys >> np.uint64(low), np.arange((1 << (packing.bits - low)) + 1, dtype=np.uint64))
                for shard in np.flatnonzero(np.diff(edges)).tolist():
                    own = slice(edges[shard], edges[shard + 1])
                    rest = rests[own] if packing.rest_bits else None
                    rows.append((length, shard, build(keys[own] & np.uint64((1 << low) - 1), counts[own], low, rest, packing.rest_bits)))
        lengths, shards, filters = zip(*rows) if rows else ((), (), ())
        return pa.table([pa.array(lengths, pa.int32()), pa.array(shards, pa.int32()), pa.array(filters, pa.binary())], ["length", "shard", "phrases"])

    return sent


def merge_phrases(id_bits: int, split: int, least: int):
    """The phrases of one length and range that occur ``least`` times or more in all chunks."""

    def merged(table: pa.Table) -> pa.Table:
        packing = Packing(table["length"][0].as_py(), id_bits)
        keys, rests, counts = added_up(*(np.concatenate(c) for c in zip(*(read(raw) for raw in table["phrases"].to_pylist()))))
        often = counts >= least
        high = np.uint64(table["shard"][0].as_py()) << np.uint64(max(packing.bits - split, 0))
        ids = packing.unpack(keys[often] | high, rests[often])
        return pa.table([pa.array(list(ids), pa.list_(pa.int64())), pa.array(counts[often], pa.int64())], ["ids", "f"])

    return merged


def count_phrases(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Phrases of one to four words that occur ``least`` times or more.

    Returns the words (lang, word, f, id), the phrases (ids, f) and the number of all words (lang, n).
    """
    text = F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), text)
    fields = "chunk long, lang string, words array<string>, n array<long>, total long, stream binary"
    streams = stored(docs.mapInArrow(word_streams, fields), "word-streams")
    said = streams.select("chunk", "lang", F.posexplode(F.arrays_zip("words", "n")).alias("place", "w"))
    said = said.select("chunk", "lang", (F.col("place") + 1).alias("number"), F.col("w.words").alias("word"), F.col("w.n").alias("n"))
    words = said.groupBy("lang", "word").agg(F.sum("n").alias("f")).where(F.col("f") >= least)
    words = numbered(words, "frequent-words")

    totals = streams.groupBy("lang").agg(F.sum("total").alias("n"))
    size, last = totals.agg(F.sum("n")).first()[0] or 0, words.agg(F.max("id")).first()[0] or 1
    id_bits, split = last.bit_length(), max(size // SHARD, 1).bit_length()
    ids = said.join(words, ["lang", "word"]).select(F.col("chunk").alias("of"), F.col("number").alias("word"), "id")
    sent = streams.select("chunk", "stream").groupBy("chunk").cogroup(ids.groupBy("of"))
    sent = sent.applyInArrow(send_phrases(id_bits, split), "length int, shard int, phrases binary")
    phrases = sent.groupBy("length", "shard").applyInArrow(merge_phrases(id_bits, split, least), "ids array<long>, f long")
    return words, stored(phrases.unionAll(words.select(F.array("id"), "f")), "frequent-phrases"), totals


def collocations(docs: DataFrame, top: int = 2000, least: int = 30, nested: int = 80) -> DataFrame:
    """The ``top`` phrases of each language in ``docs`` (lang, text) whose words belong together most.

    Texts are compared with A-Z in lower case. Punctuation and line breaks end a phrase; spaces and tabs
    separate words. A phrase of two to four words that occurs ``a`` times, ``least`` or more, is cut in
    two where its parts, with ``l`` and ``r`` occurrences, make it look most like chance: the ``score``
    is the least of 2,000,000 a / (l + r), rounded down, so 1,000,000 means that no part occurs alone.
    Phrases that lie in a longer one at least ``nested`` percent of the time are left out.

    Returns lang, rank, phrase, a, l, r, n (words of the language) and score. Ties go to the more
    frequent phrase, then to the first in byte order. A null language is ``und``; null and empty texts hold
    no phrase; repeated rows count each. Other columns are ignored.
    """
    words, phrases, totals = count_phrases(docs, least)
    long = phrases.where(F.size("ids") > 1)

    cut = long.select("ids", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k"))
    cut = cut.withColumns({"left": F.slice("ids", 1, F.col("k")), "right": F.slice("ids", F.col("k") + 1, F.size("ids") - F.col("k"))})
    cut = cut.join(phrases.select(F.col("ids").alias("left"), F.col("f").alias("l")), "left")
    cut = cut.join(phrases.select(F.col("ids").alias("right"), F.col("f").alias("r")), "right")
    score = F.expr("cast(cast(a as decimal(38, 0)) * 2000000 div (cast(l as decimal(38, 0)) + r) as long)")
    cut = cut.groupBy("ids", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    parts = F.flatten(
        F.transform(
            F.filter(F.array(F.lit(2), F.lit(3)), lambda size: size < F.size("ids")),
            lambda size: F.transform(F.sequence(F.lit(1), F.size("ids") - size + 1), lambda at: F.slice("ids", at, size)),
        )
    )
    around = long.select(F.explode(parts).alias("ids"), "f").groupBy("ids").agg(F.max("f").alias("around"))
    covered = f"cast(around as decimal(38, 0)) * 100 >= cast(a as decimal(38, 0)) * {nested}"
    own = cut.join(around, "ids", "left").where(f"around is null or not {covered}").select("ids", "a", "cut.*")

    # Phrases that can't be among the first, whatever their words are, go before words are looked up.
    by_lang = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    own = own.join(words.select(F.array("id").alias("first"), "lang"), F.slice("ids", 1, 1) == F.col("first")).drop("first", "k")
    own = stored(own.withColumn("rank", F.rank().over(by_lang)).where(F.col("rank") <= top).drop("rank"), "best-phrases")
    spelt = own.select("ids", F.posexplode("ids").alias("at", "id")).join(words.select("id", "word"), "id")
    spelt = spelt.groupBy("ids").agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    found = own.join(spelt, "ids").withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)
    return found.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
