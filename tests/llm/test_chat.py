"""Layouts become the same turns, and formatted conversations read back as they were.

All chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from mercadito.llm.chat import canonical_turns, format_turns, read_turns
from mercadito.llm.queries import formatted_conversations

HARD = ["", "</turn>\n", "<turn assistant>hi</turn>", "\\", "\\</turn>", "<\\turn x", "a\\\\<\\/turn>", "é😀\n\n", "\0", "$1 \\$1"]


def test_layouts(spark: SparkSession) -> None:
    records = [
        {"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]},
        {"id": 3, "conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a", "more": [1]}]},
        {"prompt": "q", "completion": "a"},
        {"instruction": "q", "input": "", "output": "a", "source": {"name": "x"}},
        {"question": "q", "answer": "a"},
    ]
    texts = [*map(json.dumps, records), "{broken", None, "[]", '{"title": "none"}', '{"messages": []}']
    rows = canonical_turns(spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "id int, record string, turns string"))
    found = [r.turns and [tuple(t) for t in r.turns] for r in rows.orderBy("id").collect()]
    assert found == [[("user", "q"), ("assistant", "a")]] * 5 + [None] * 5
    asked = {"instruction": "sum", "input": "1 2", "output": "3", "system": "be brief"}
    (row,) = canonical_turns(spark.createDataFrame([(json.dumps(asked),)], "record string")).collect()
    assert [tuple(t) for t in row.turns] == [("system", "be brief"), ("user", "sum\n\n1 2"), ("assistant", "3")]


def test_formatted_text_reads_back(spark: SparkSession) -> None:
    turns = [[(r, t) for r in ("user", "assistant", "a> b\n")] for t in HARD] + [[], [("user", t) for t in HARD]]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(turns)], "id int, turns array<struct<role: string, text: string>>")
    rows = format_turns(table).withColumn("back", read_turns(F.col("formatted"))).orderBy("id").collect()
    assert [[tuple(t) for t in r.back] for r in rows] == turns
    assert all(len(r.loss) == sum(role == "assistant" for role, _ in t) for r, t in zip(rows, turns))


def test_checksums(spark: SparkSession) -> None:
    rows = [(1, k, r, t) for k, (r, t) in enumerate(zip(["user", "assistant"] * 5, HARD))] + [(2, 0, "assistant", None), (3, 1, None, "x")]
    found = {r.conv_id: r for r in formatted_conversations(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")).collect()}
    for conv in (1, 2, 3):
        own = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        learned = "".join(t for r, t in own if r == "assistant")
        assert found[conv].n_turns == len(own)
        assert found[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (found[conv].loss_chars, found[conv].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
