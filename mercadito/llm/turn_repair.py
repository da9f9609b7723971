"""Repair of conversations whose turns don't alternate, by the cheapest edits.

A sound conversation is empty, or holds pairs of a user's and an assistant's turn, perhaps after one
system turn. Turns that are blank or said before must go. The others may stay, go or change their
role, and empty turns may be put in between. This is an edit distance to a regular language with four
states: nothing yet, after system, after user, after assistant.

The costs of finishing from each state, less the least of them, form one of few vectors. How a vector
changes over every possible block of BLOCK turns is tabulated once (the method of the Four
Russians), so a conversation is read backward a block at a time, by look-up. Then the edits are
traced forward: each block is expanded backward from the vector at its end, and where edits
cost the same, the first in the alphabet is taken, so the result is unique.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn of each role, by the state before it; a missing one is not allowed.
AFTER = {
    "s": {START: SYSTEM},
    "u": {START: USER, SYSTEM: USER, ASSISTANT: USER},
    "a": {USER: ASSISTANT},
    "": {},
}
#: The state after an added turn or a changed role: only one role may follow each state.
NEXT = (USER, USER, ASSISTANT, USER)
ROLE = {USER: "user", ASSISTANT: "assistant"}
RELABEL, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
IMPOSSIBLE = 1000
#: What a turn may be to the tables: one that must go, or a role's initial and whether its text is cut off.
GONE = 0
SYMBOLS = (None, *((role, cut) for role in AFTER for cut in (False, True)))
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
SPACE = " \t\n\x0b\x0c\r"
TURNS = "conv_id bigint, place bigint, edit string, fault int, turn bigint, was string, role string, text string"
TURN_SCHEMA = pa.schema(
    [("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("fault", pa.int32())]
    + [("turn", pa.int64())]
    + [(name, pa.string()) for name in ("was", "role", "text")]
)
SUMMARY_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string()), ("repaired_sha256", pa.string())]
)


def with_insertions(costs: list[int]) -> tuple[int, ...]:
    """Costs from each state if turns may be added first."""
    for _ in range(3):
        costs = [min(cost, INSERT + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


def choices(symbol: int, after: tuple[int, ...], state: int) -> list[tuple[str, int, int]]:
    """The edits of one turn in a state: letter, cost until the end, and state after it."""
    found = [("D", DELETE + after[state], state)]
    if symbol != GONE:
        role, cut = SYMBOLS[symbol]
        extra = CUT_OFF * cut
        if state in AFTER[role]:
            found.append(("K", extra + after[AFTER[role][state]], AFTER[role][state]))
        found.append(("R", extra + RELABEL + after[NEXT[state]], NEXT[state]))
    return found


class Tables:
    """All vectors of costs, and how each changes over a turn and over a block of turns."""

    def __init__(self, block: int = BLOCK) -> None:
        self.block = block
        self.end = with_insertions([0, IMPOSSIBLE, IMPOSSIBLE, 0])
        vectors = [self.end]
        #: For each vector and symbol the vector before that turn, and what the turn adds to the costs.
        self.turn: list[list[tuple[int, int]]] = []
        #: For each vector, symbol and state the edit to take and the state after it.
        self.edit: list[list[list[tuple[str, int]]]] = []
        while len(self.turn) < len(vectors):
            vector, before, edits = vectors[len(self.turn)], [], []
            for symbol in range(len(SYMBOLS)):
                costs = with_insertions([min(c for _, c, _ in choices(symbol, vector, state)) for state in range(4)])
                normal = tuple(cost - min(costs) for cost in costs)
                if normal not in vectors:
                    vectors.append(normal)
                before.append((vectors.index(normal), min(costs)))
                edits.append([self._first(symbol, vector, costs, state) for state in range(4)])
            self.turn.append(before)
            self.edit.append(edits)
        self.blocks = [self._over_blocks(vector) for vector in range(len(vectors))]

    def _first(self, symbol: int, after: tuple[int, ...], costs: tuple[int, ...], state: int) -> tuple[str, int]:
        """The first letter among the edits that cost least."""
        equal = [(letter, then) for letter, cost, then in choices(symbol, after, state) if cost == costs[state]]
        if INSERT + costs[NEXT[state]] == costs[state]:
            equal.append(("I", NEXT[state]))
        return min(equal)

    def _over_blocks(self, vector: int) -> list[tuple[int, int]]:
        """The vector before every block of symbols (numbered with the last symbol lowest), and the cost it adds."""
        known = [(vector, 0)]
        for _ in range(self.block):
            # The next symbol to the left becomes the highest digit.
            known = [
                (self.turn[v][symbol][0], cost + self.turn[v][symbol][1]) for symbol in range(len(SYMBOLS)) for v, cost in known
            ]
        return known

    def repair(self, symbols: bytes) -> tuple[str, list[int]]:
        """The edits of a conversation, and the state after each of them."""
        vector, ends = 0, []
        first = len(symbols) % self.block
        for begin in range(len(symbols) - self.block, first - 1, -self.block):
            ends.append(vector)
            number = 0
            for symbol in symbols[begin : begin + self.block]:
                number = number * len(SYMBOLS) + symbol
            vector = self.blocks[vector][number][0]
        ends.append(vector)
        letters, states, state, begin = [], [], START, 0
        for at in range(first, len(symbols) + 1, self.block):
            # Expand the block: the vector after each of its turns, from its end backward.
            after = [ends.pop()]
            for symbol in reversed(symbols[begin + 1 : at]):
                after.append(self.turn[after[-1]][symbol][0])
            for symbol in symbols[begin:at]:
                edits, letter = self.edit[after.pop()][symbol], "I"
                while letter == "I":
                    letter, state = edits[state]
                    letters.append(letter)
                    states.append(state)
            begin = at
        while self.end[state]:
            state = NEXT[state]
            letters.append("I")
            states.append(state)
        return "".join(letters), states


@cache
def tables() -> Tables:
    return Tables()


def with_faults(turns: DataFrame) -> DataFrame:
    """Add ``fault``: a turn is blank, repeats an earlier turn's role and text, is cut off, or has none (null)."""
    said = F.btrim("text", F.lit(SPACE))
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    fault = F.when(said == "", BLANK).when(F.row_number().over(same) > 1, DUPLICATE)
    return turns.withColumn("fault", fault.when(~F.right(said, F.lit(1)).isin(".", "!", "?"), TRUNCATED))


def symbol_of(role: Column, fault: Column) -> Column:
    """The number in SYMBOLS of a turn."""
    number = F.when(fault.isin(BLANK, DUPLICATE), GONE)
    for k, initial in enumerate(AFTER):
        if initial:
            number = number.when(F.left(role, F.lit(1)) == initial, 1 + 2 * k + (F.coalesce(fault, F.lit(0)) == TRUNCATED).cast("int"))
    return number.otherwise(1 + 2 * list(AFTER).index("") + (F.coalesce(fault, F.lit(0)) == TRUNCATED).cast("int"))


def repair_turns(rows: DataFrame) -> DataFrame:
    """The edits that repair every conversation of ``rows`` (conv_id, turn, role, text).

    Returns a row per edit: conv_id, place (from 0), edit (K keep, R change the role, D delete, I
    insert), fault (1 blank, 2 duplicate, 3 cut off, or null), turn and the role it ``was``, and the
    repaired role and text. All edits of a conversation lie in one partition, in order.

    Turns are taken by ``turn``, nulls first, those of one turn by role and text. Null roles and texts
    count as empty. Repeated rows are turns of their own, so all but the first are duplicates. Roles
    are told apart by their first letter. Other columns are ignored.

    A conversation may be of any length: its turns pass twice, first as one byte each, from which
    the edits are found, then with their texts, which are not held.
    """
    text = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    turns = with_faults(rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *text))
    turns = turns.withColumns({"symbol": symbol_of(F.col("role"), F.col("fault")), "hash": F.xxhash64("text")})
    turns = turns.withColumn("pass", F.explode(F.array(F.lit(0), F.lit(1))))
    turns = turns.withColumn("text", F.when(F.col("pass") == 1, F.col("text")))
    order = ("conv_id", "pass", "turn", "role", "hash", "fault")
    turns = turns.repartition("conv_id").sortWithinPartitions(*order)
    return turns.select("conv_id", "pass", "symbol", "turn", "role", "text", "fault").mapInArrow(edited, TURNS)


def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of conversations that come as all their symbols, then all their turns."""
    out, size = [], 0
    for conv_id, both in groupby(rows_of(batches), key=itemgetter(0)):
        for again, turns in groupby(both, key=itemgetter(1)):
            if not again:
                letters, states = tables().repair(bytes(row[2] for row in turns))
                continue
            for place, (letter, state) in enumerate(zip(letters, states)):
                if letter == "I":
                    row = (conv_id, place, letter, None, None, None, ROLE[state], "")
                else:
                    *_, turn, role, text, fault = next(turns)
                    row = (conv_id, place, letter, fault, turn, role, ROLE[state] if letter == "R" else role, text)
                out.append(row)
                size += 100 + len(row[-1])
                if size > 4_000_000:
                    yield batch_of(out, TURN_SCHEMA)
                    out, size = [], 0
    yield batch_of(out, TURN_SCHEMA)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))


def batch_of(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def summaries(edits: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair_turns``.

    Returns conv_id; gaps (turn numbers missing between the least and the greatest); how many turns
    were blank, duplicate and truncated; illegal (neighbours that may not follow each other); the
    cost and letters (``audit``) of the edits; and a hash of the repaired turns, each written as
    ``role:text``, joined by line breaks.
    """

    def told(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for conv_id, turns in groupby(rows_of(batches), key=itemgetter(0)):
            faults, numbers, lowest, last, illegal, cost, audit = [0] * 4, 0, None, None, 0, 0, []
            before, digest, joint = None, hashlib.sha256(), ""
            for _, _, edit, fault, turn, was, role, text in turns:
                audit.append(edit)
                cost += {"K": 0, "R": RELABEL, "D": DELETE, "I": INSERT}[edit]
                if edit != "I":
                    faults[fault or 0] += 1
                    cost += CUT_OFF * (fault == TRUNCATED and edit != "D")
                    illegal += before is not None and before + was[:1] not in ("su", "ua", "au")
                    before = was[:1]
                    if turn is not None:
                        lowest = turn if lowest is None else lowest
                        numbers += turn != last
                        last = turn
                if edit != "D":
                    digest.update(f"{joint}{role}:{text}".encode())
                    joint = "\n"
            gaps = last - lowest + 1 - numbers if numbers else 0
            out.append((conv_id, gaps, *faults[1:], illegal, cost, "".join(audit), digest.hexdigest()))
            if len(out) == 10_000:
                yield batch_of(out, SUMMARY_SCHEMA)
                out = []
        yield batch_of(out, SUMMARY_SCHEMA)

    return edits.mapInArrow(told, ", ".join(f"{f.name} {'string' if f.type == pa.string() else 'bigint'}" for f in SUMMARY_SCHEMA))
