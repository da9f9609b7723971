"""Token counts, packing and token files against direct calls of the tokenizer."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mercadito.llm.encoding import PieceEncoder, tokenizer_path
from mercadito.llm.packing import pack, plan, token_pieces
from mercadito.llm.token_counts import count_tokens
from mercadito.llm.token_files import read_token_files, write_token_files

BYTES, WORDS = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("word_bpe_49k.json")
# Texts made up for the test: runs of white space, special strings, zero bytes, odd scripts.
TEXTS = [None, "", " ", "  ", "a  b", "a   b ", " a", "a\n  b", "\ta b", "x  <|endoftext|>  y", "a\0b c", "é ́a"]
TEXTS += ["it's  the", "　 x ", "don't <|startoftext|>a", "a \x1c b", "same text", "same text", "word " * 3000, "x" * 9000]


def expected(path: str, text: str | None) -> list[int]:
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def docs(spark: SparkSession) -> DataFrame:
    rows = [(i, t, "extra", -1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, ids string, n_tokens int").repartition(3)


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_pieces_give_the_ids_of_the_whole_text(path: str) -> None:
    known = PieceEncoder(path, memory=2_000)  # so small that pieces are forgotten on the way
    for _ in range(2):
        for text in TEXTS:
            assert np.frombuffer(next(known.encode([text])), "<u4").tolist() == expected(path, text), repr(text)[:60]


def test_counts_match_the_tokenizer(docs: DataFrame) -> None:
    found = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(docs, BYTES).collect()}
    for i, text in enumerate(TEXTS):
        n = len(expected(BYTES, text))
        assert found[i] == (len((text or "").encode()), n, n > 1024)


def test_token_files_return_what_was_written(docs: DataFrame, tmp_path) -> None:
    write_token_files(docs, WORDS, f"{tmp_path}/tokens", end_id=2, block_bytes=100)
    rows = sorted(read_token_files(docs.sparkSession, f"{tmp_path}/tokens").collect())
    start = 0
    for row, text in zip(rows, TEXTS, strict=True):
        ids = [*expected(WORDS, text), 2]
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert (row.start, row.n_tokens) == (start, len(ids))
        start += len(ids)
    few = read_token_files(docs.sparkSession, f"{tmp_path}/tokens", doc_ids=[4, 17]).collect()
    assert sorted(few) == [rows[4], rows[17]]


def test_token_files_of_an_empty_table(docs: DataFrame, tmp_path) -> None:
    write_token_files(docs.where("false"), WORDS, f"{tmp_path}/tokens", end_id=2)
    assert read_token_files(docs.sparkSession, f"{tmp_path}/tokens").count() == 0


def test_packing_places_every_piece_without_gaps(docs: DataFrame) -> None:
    pieces = token_pieces(docs, WORDS, end_id=0, longest=512).withColumn("crc", F.crc32("ids")).drop("ids")
    rows = pack(pieces.withColumn("offset", F.lit("old")), 512).collect()
    for i, text in enumerate(TEXTS):
        ids = np.array([*expected(WORDS, text), 0], "<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.start for r in own] == list(range(0, len(ids), 512))
        assert [r.crc for r in own] == [zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own]
    sequences: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 512
    assert len(sequences) <= -(-sum(r.length for r in rows) // 512) + 1
    assert pack(pieces.where("false"), 512).count() == 0


def test_plan_is_close_to_the_least_number_of_sequences() -> None:
    lengths = np.minimum(np.random.default_rng(1).lognormal(6, 1.1, 50_000).astype(int) + 1, 2048)
    counts = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True))))
    used: dict[int, int] = {}
    for group, n in (groups := plan(counts, 2048)):
        assert sum(group) <= 2048
        for x in group:
            used[x] = used.get(x, 0) + n
    assert used == counts
    assert sum(n for _, n in groups) <= 1.005 * lengths.sum() / 2048
