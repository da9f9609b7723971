"""Repaired conversations against a search through all edits."""

from __future__ import annotations

import hashlib
import random
from functools import cache

from pyspark.sql import SparkSession

from mercadito.llm.queries import repaired_conversations
from mercadito.llm.turn_repair import repair_turns


def plain(turns: list[tuple[str, str]]) -> tuple:
    """Faults, cost, letters and hash of the cheapest repair, by comparing every string of edits."""
    faults, seen = [], set()
    for role, text in turns:
        said = text.strip(" \t\n\x0b\x0c\r")
        faults.append("b" if not said else "d" if (role, text) in seen else "" if said[-1] in ".!?" else "t")
        seen.add((role, text))
    # Roles said so far, shortened to what decides on the rest.
    after = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}

    @cache
    def best(at: int, state: str, added: int) -> tuple[int, str, tuple[str, ...]]:
        found = [(0, "", ())] if at == len(turns) and state in ("", "a") else []
        if added < 2:
            for role in ("user", "assistant"):
                if then := after.get((state, role[0])):
                    cost, letters, lines = best(at, then, added + 1)
                    found.append((cost + 3, "I" + letters, (f"{role}:", *lines)))
        if at < len(turns):
            cost, letters, lines = best(at + 1, state, 0)
            found.append((cost + 4, "D" + letters, lines))
            if faults[at] not in ("b", "d"):
                role, text = turns[at]
                for letter, price, new in (("K", 0, role), ("R", 3, "user"), ("R", 3, "assistant")):
                    if then := after.get((state, new[:1])):
                        cost, letters, lines = best(at + 1, then, 0)
                        found.append((cost + price + 3 * (faults[at] == "t"), letter + letters, (f"{new}:{text}", *lines)))
        return min(found, default=(10**6, "", ()))

    cost, letters, lines = best(0, "", 0)
    near = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (*(faults.count(f) for f in "bdt"), near, cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_matches_a_search_of_all_edits(spark: SparkSession) -> None:
    r = random.Random(5)
    texts = ["", " \n", "Yes.", "No", "Why?", "Good! ", "été.", "x" * 20_000]  # made-up turns
    roles = ["system", "user", "assistant", "user", "assistant", "tool", ""]
    turn = lambda n: (r.choice(roles), r.choice(texts) + r.choice(["", str(n), f"{n}."]))
    chats = {k: [turn(n) for n in range(r.randrange(0, 14))] for k in range(400)}
    chats[1000] = [("user", f"{k}.") for k in range(3000)]
    rows = [(k, n, role, text, "extra") for k, turns in chats.items() for n, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, place string").repartition(5)
    found = {row.conv_id: tuple(row)[2:] for row in repaired_conversations(table, spark.range(0, 1001).toDF("conv_id")).collect()}
    for k, turns in chats.items():
        if k < 1000:
            assert found[k] == plain(turns), turns
    assert found[1000][3:6] == (2999, 4500, "KR" * 1500)
    assert found[999] == (0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())


def test_gaps_nulls_and_repeated_turns(spark: SparkSession) -> None:
    # Made-up turns; the first has no number, and number 3 comes twice.
    rows = [(1, None, "system", "Be kind."), (1, 3, "user", "Hi!"), (1, 3, "user", "Hi!"), (1, 7, None, None), (1, 8, "assistant", "Hello.")]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    (row,) = repaired_conversations(table, table).collect()
    assert (row.gaps, row.blank, row.duplicate, row.truncated, row.audit, row.cost) == (3, 1, 1, 0, "KKDDK", 8)
    turns = [(r.edit, r.role, r.text) for r in sorted(repair_turns(table).collect(), key=lambda r: r.place) if r.edit != "D"]
    assert turns == [("K", "system", "Be kind."), ("K", "user", "Hi!"), ("K", "assistant", "Hello.")]
    assert repaired_conversations(table.limit(0), table.limit(0)).count() == 0
