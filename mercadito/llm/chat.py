"""Chat training texts from conversations in many layouts.

Records arrive as JSON with different fields: lists of messages, prompt and completion,
instruction and output. The nested field paths of a record are hashed to a fingerprint, and each
fingerprint selects one declarative mapping, found once, that turns the record into turns.

The template marks a turn as ``<turn ROLE>TEXT</turn>`` and a line break. Within texts, backslashes
are doubled and a backslash breaks up the two marks, so no text can open or close a turn and
every formatted conversation can be read back.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<turn ", "</turn>\n"
TURNS = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class Messages:
    """Turns from a list of messages; ``roles`` renames the roles of layouts that have their own."""

    items: str
    role: str
    text: str
    roles: dict[str, str] = field(default_factory=dict)

    @property
    def needs(self) -> frozenset[str]:
        return frozenset({f"{self.items}[].{self.role}", f"{self.items}[].{self.text}"})

    def turns(self, record: dict) -> list[dict]:
        found = [m for m in record[self.items] if isinstance(m, dict)]
        return [{"role": self.roles.get(m.get(self.role), m.get(self.role)), "text": m.get(self.text)} for m in found]


@dataclass(frozen=True)
class Fields:
    """Turns from single fields: for each role the fields whose texts it says; those ending in ? may lack."""

    said: tuple[tuple[str, tuple[str, ...]], ...]

    @property
    def needs(self) -> frozenset[str]:
        return frozenset(name for _, names in self.said for name in names if name[-1] != "?")

    def turns(self, record: dict) -> list[dict]:
        out = []
        for role, names in self.said:
            texts = [record.get(name.rstrip("?")) for name in names]
            if any(texts) or all(name[-1] != "?" for name in names):
                out.append({"role": role, "text": "\n\n".join(str(t) for t in texts if t)})
        return out


ASKED = ("system", ("system?",))
LAYOUTS: tuple[Messages | Fields, ...] = (
    Messages("messages", "role", "content"),
    Messages("messages", "role", "text"),
    Messages("conversations", "from", "value", {"human": "user", "gpt": "assistant"}),
    Fields((ASKED, ("user", ("instruction", "input?")), ("assistant", ("output",)))),
    Fields((ASKED, ("user", ("instruction", "context?")), ("assistant", ("response",)))),
    Fields((ASKED, ("user", ("prompt",)), ("assistant", ("completion",)))),
    Fields((ASKED, ("user", ("prompt",)), ("assistant", ("response",)))),
    Fields((ASKED, ("user", ("question",)), ("assistant", ("answer",)))),
)


def field_paths(value: object, path: str = "") -> Iterable[str]:
    """Paths of all fields in a record; the items of a list share theirs."""
    if isinstance(value, dict):
        for name, inner in value.items():
            yield from field_paths(inner, f"{path}.{name}" if path else name)
    elif isinstance(value, list):
        for inner in value:
            yield from field_paths(inner, f"{path}[]")
    if path:
        yield path


def fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def canonical_turns(records: DataFrame, record: str = "record") -> DataFrame:
    """Add ``turns`` (role, text) and ``layout``, the fingerprint of its field paths, to JSON records.

    Fields that no mapping uses don't matter, except to the fingerprint. If several mappings fit,
    the first of LAYOUTS is taken. Null records, broken JSON and unknown layouts stay, with null
    turns. Columns already named turns or layout are replaced.
    """

    @F.arrow_udf(f"struct<turns: {TURNS}, layout: string>")
    def converted(batch: pa.Array) -> pa.Array:
        known: dict[str, Messages | Fields | None] = {}
        turns, layouts = [], []
        for text in batch.to_pylist():
            try:
                value = json.loads(text or "null")
            except ValueError:
                value = None
            paths = set(field_paths(value)) if isinstance(value, dict) else set()
            layout = fingerprint(paths) if paths else None
            if layout not in known:
                known[layout] = next((m for m in LAYOUTS if m.needs <= paths), None)
            turns.append(known[layout].turns(value) if known[layout] else None)
            layouts.append(layout)
        text_pair = pa.struct([("role", pa.string()), ("text", pa.string())])
        return pa.StructArray.from_arrays([pa.array(turns, pa.list_(text_pair)), pa.array(layouts, pa.string())], ["turns", "layout"])

    kept = [c for c in records.columns if c.lower() not in ("turns", "layout")]
    return records.select(*kept, converted(F.col(record)).alias("_new")).select(*kept, "_new.*")


def escaped(text: Column) -> Column:
    """Text in which neither mark occurs."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(text, F.lit("<turn "), F.lit("<\\turn ")), F.lit("</turn>"), F.lit("<\\/turn>"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turns(chats: DataFrame, learned: str = "assistant") -> DataFrame:
    """Add ``formatted`` and ``loss`` to conversations with ``turns``.

    ``loss`` lists begin and end, in characters of ``formatted``, of each text that the model is
    to learn: those of the role ``learned``, without marks. Null roles and texts count as empty,
    no turns give an empty text, and null turns give null.
    """
    parts = F.transform(
        "turns",
        lambda t: F.struct(
            F.concat(F.lit(OPEN), F.url_encode(F.coalesce(t.role, F.lit(""))), F.lit(">")).alias("head"),
            escaped(F.coalesce(t.text, F.lit(""))).alias("body"),
            F.coalesce(t.role == learned, F.lit(False)).alias("learned"),
        ),
    )
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<begin: int, end: int>>").alias("loss"))

    def spans(state: Column, part: Column) -> Column:
        first = state["at"] + F.length(part["head"])
        last = first + F.length(part["body"])
        span = F.array(F.struct(first.alias("begin"), last.alias("end")))
        return F.struct(
            (last + len(CLOSE)).alias("at"), F.when(part["learned"], F.concat(state["loss"], span)).otherwise(state["loss"]).alias("loss")
        )

    chats = chats.withColumn("_parts", parts)
    text = F.array_join(F.transform("_parts", lambda p: F.concat(p["head"], p["body"], F.lit(CLOSE))), "")
    return chats.withColumns({"formatted": text, "loss": F.aggregate("_parts", begin, spans, lambda s: s["loss"])}).drop("_parts")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    parts = F.filter(F.split(formatted, CLOSE), lambda p: p != "")
    head = lambda p: F.substring_index(p, ">", 1)
    return F.transform(
        parts,
        lambda p: F.struct(
            F.url_decode(F.substr(head(p), F.lit(len(OPEN) + 1))).alias("role"),
            unescaped(F.substr(p, F.length(head(p)) + 2)).alias("text"),
        ),
    )


def learned_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(
        F.transform(loss, lambda s: unescaped(F.substr(formatted, s["begin"] + 1, s["end"] - s["begin"]))), ""
    )


def records_from_rows(rows: DataFrame) -> DataFrame:
    """One JSON record of messages for each conv_id from a table with a row per turn.

    Turns are in the order of ``turn``; rows that share it follow by role and text. Null texts are
    empty, and repeated rows are turns each.
    """
    message = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(message)).alias("messages"))
    messages = F.transform("messages", lambda m: F.struct(m["role"].alias("role"), m["text"].alias("text")))
    return chats.select("conv_id", F.to_json(F.struct(messages.alias("messages"))).alias("record"))
