"""Pseudonyms keep format and validity, link equal values and leave other numbers alone.

All personal data here is made up for the tests.
"""

from __future__ import annotations

from datetime import timedelta

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import SparkSession

from mercadito.llm.pseudonyms import FIRST_DAY, characters, check_digit, iban_remainder, pseudonym, pseudonymize, replace_private

KEY = b"0123456789abcdef"


def test_images_are_one_to_one_within_a_format() -> None:
    assert len({characters(f"{n:03d}x", KEY, "test") for n in range(1000)}) == 1000
    days = {(FIRST_DAY + timedelta(n)).isoformat() for n in range(73_049)}
    assert {pseudonym("date", d, KEY) for d in days} == days


@given(st.text(max_size=300))
def test_format_stays(text: str) -> None:
    image = characters(text, KEY, "test")
    shape = lambda s: [("0" if c.isdigit() else "A" if c.isupper() else "a") if c.isascii() and c.isalnum() else c for c in s]
    assert shape(image) == shape(text)


def test_checks_still_hold() -> None:
    card = pseudonym("card", "4111 1111 1111 1111", KEY)
    digits = card.replace(" ", "")
    assert card[4::5] == "   " and check_digit(digits[:-1]) == digits[-1] and digits != "4111111111111111"
    assert iban_remainder(pseudonym("iban", "GB82 WEST 1234 5698 7654 32", KEY).replace(" ", "")) == 1
    assert pseudonym("card", "4111111111111112", KEY) is None
    assert pseudonym("date", "2023-02-29", KEY) is None


def test_finds_values_next_to_each_other_and_to_symbols() -> None:
    text = "4111111111111111 97.51.17.173 a.b@mail.example.com### +1 (017) 555-7713!! 4111111111111112 v1.2.3"
    new, spans = replace_private(text, KEY)
    assert [text[b:e] for _, b, e in spans] == ["4111111111111111", "97.51.17.173", "a.b@mail.example.com", "+1 (017) 555-7713"]
    assert new.endswith("!! 4111111111111112 v1.2.3") and "555-7713" not in new
    assert replace_private("x " * 99_999 + "call 4111111111111111", KEY)[1][0][0] == "card"


def test_equal_values_stay_equal_in_any_spelling() -> None:
    digits = lambda s: "".join(c for c in s if c.isdigit())
    image = lambda text: replace_private(f"see {text}.", KEY)[0][4:-1]
    spanish = {digits(image(t)) for t in ("+34 911 234 567", "+34911234567", "+34-911-234-567")}
    american = {digits(image(t))[-10:] for t in ("(555) 234-4567", "555-234-4567", "1-555-234-4567", "+1 555 234 4567", "555.234.4567")}
    assert len(spanish) == len(american) == 1 and not spanish & {"34911234567"} and not american & {"5552344567"}
    assert image("(555) 234-4567")[4:6] == ") "
    iso, day_first, month_first = (image(t) for t in ("1984-12-31", "31/12/1984", "12/31/1984"))
    assert "/".join(reversed(iso.split("-"))) == day_first != "31/12/1984"
    assert f"{month_first[3:5]}/{month_first[:2]}{month_first[5:]}" == day_first


def test_social_security_numbers_stay_valid() -> None:
    images = [pseudonym("ssn", f"{area:03d}-12-3456", KEY) for area in range(1000)]
    valid = [x for x in images if x]
    assert len(set(valid)) == len(valid) == 898  # areas but 000, 666 and 900 to 999
    assert all(x[:3] not in ("000", "666") and x[0] != "9" and x[4:6] != "00" and x[7:] != "0000" for x in valid)


def test_other_numbers_stay() -> None:
    text = "1.555.234.45678 pp. 245-300 555-123-4567-8 13/13/2001 10.234.4567 000-12-3456 2024-13-01 555 234 4567"
    assert replace_private(text, KEY) == (text, [])


def test_documents(spark: SparkSession) -> None:
    texts = [None, "", "nothing here, version 2.0", "card 4111111111111111", "again: 4111111111111111."]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id int, text string, private string")
    rows = sorted(pseudonymize(docs, "key").collect())
    assert [r.text for r in rows[:3]] == texts[:3]
    assert rows[3].text[5:21] == rows[4].text[7:23] != "4111111111111111"
    assert [len(r.private) for r in rows] == [0, 0, 0, 1, 1]
    assert (rows[3].private[0].begin, rows[3].private[0].end) == (5, 21)
    assert pseudonymize(docs.where("false"), "key").count() == 0
