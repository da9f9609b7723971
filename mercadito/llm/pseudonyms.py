"""Format-preserving pseudonyms for personal data in texts.

A value is found by its shape, validated (checksums, ranges, calendar), and replaced by its image
under a keyed permutation of all values of the same format: a Feistel network over its
characters. A card number stays a valid card number and a date stays a date. The permutation
depends on nothing but the key and the format, so equal values stay equal across documents
and can still be linked, and two different values never meet.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from datetime import date, datetime, timedelta
from functools import lru_cache
from math import prod

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FIRST_DAY, DAYS = date(1900, 1, 1), 73_049  # the days of 1900 to 2099

#: Each alternative starts at a boundary and has bounded parts, so that long texts scan in linear time.
PRIVATE = re.compile(
    r"""
      (?<![\w.+-]) (?P<email> [\w.+-]{1,64} @ (?:[\w-]{1,63}\.){1,8} [^\W\d_]{2,24} ) (?![\w-])
    | (?<![^\W_]) (?:token|secret|password|passwd|api[_-]?key|access[_-]?key) \s{0,3} [:=] \s{0,3} ["']?
          (?P<secret> (?=[A-Za-z_-]{0,64}[0-9]) [A-Za-z0-9_-]{16,256} )
    | (?<![\w.]) (?P<ip> [0-9]{1,3} (?:\.[0-9]{1,3}){3} ) (?!\w|\.[0-9])
    | (?<![\w/.-]) (?P<date> [0-9]{4}-[0-9]{2}-[0-9]{2} | [0-9]{2}/[0-9]{2}/[0-9]{4} ) (?![\w/-])
    | (?<![\w+]) (?P<phone>
            \+[0-9]{1,3} [ .-]? (?:\([0-9]{1,4}\)|[0-9]{1,4}) (?:[ .-]?[0-9]{2,4}){2,4}
          | (?<![/.-]) (?:1[ .-])? (?:\([2-9][0-9]{2}\)[ ]?|[2-9][0-9]{2}[.-]) [2-9][0-9]{2}[.-][0-9]{4} (?!-)
          ) (?!\w)
    | (?<![\w-]) (?P<ssn> [0-9]{3}-[0-9]{2}-[0-9]{4} ) (?![\w-])
    | (?<![\w-]) (?P<iban> (?-i:[A-Z]{2}[0-9]{2} (?:[ ]?[A-Z0-9]{4}){2,7} (?:[ ]?[A-Z0-9]{1,3})?) ) (?!\w)
    | (?<![\w-]) (?<![0-9]\.) (?P<card> [0-9]{13,19} | [0-9]{4}(?:[ -][0-9]{4}){3} | [0-9]{4}[ -][0-9]{6}[ -][0-9]{5} ) (?![\w-])
    """,
    re.VERBOSE | re.IGNORECASE,
)
MAY_HOLD = re.compile(r"[0-9@]")
#: Country calling codes of one or two digits; all others have three.
CALLING_CODE = re.compile(r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3}")
AMERICAN = re.compile(r"[2-9][0-9]{2}[2-9][0-9]{6}")  # ten digits after the calling code 1
SOCIAL_SECURITY = re.compile(r"(?!000|666|9)[0-9]{3}(?!00)[0-9]{2}(?!0000)[0-9]{4}")


def permuted(number: tuple[int, int], sizes: tuple[int, int], key: bytes, form: str) -> tuple[int, int]:
    """Feistel network on pairs (a, b) with a < sizes[0] and b < sizes[1]: one-to-one for each key and form."""
    a, b = number
    for turn in range(ROUNDS):
        kept, size = (b, sizes[0]) if turn % 2 == 0 else (a, sizes[1])
        seen = hashlib.blake2b(f"{form}|{turn}|{kept}".encode(), key=key, digest_size=32).digest()
        step = int.from_bytes(seen, "big")
        for extra in range(1, size.bit_length() // 192 + 1):  # longer values take more hashed bits
            step = step << 256 | int.from_bytes(hashlib.blake2b(seen + bytes([extra]), key=key, digest_size=32).digest(), "big")
        if turn % 2 == 0:
            a = (a + step) % size
        else:
            b = (b + step) % size
    return a, b


def characters(text: str, key: bytes, form: str, letters: int = 26) -> str:
    """Permute the ASCII letters and digits of ``text``; every other character and the case stay.

    ``letters=6`` keeps hexadecimal digits hexadecimal.
    """
    at = [k for k, c in enumerate(text) if c.isascii() and c.isalnum()]
    sets = [DIGITS if text[k] in DIGITS else (LOWER if text[k] in LOWER else UPPER)[:letters] for k in at]
    half = len(at) // 2
    numbers = []
    for part in (range(half), range(half, len(at))):
        number = 0
        for k in part:
            number = number * len(sets[k]) + sets[k].index(text[at[k]])
        numbers.append(number)
    shape = "".join(s[0] for s in sets)
    sizes = (prod(map(len, sets[:half])), prod(map(len, sets[half:])))
    images = permuted((numbers[0], numbers[1]), sizes, key, f"{form}|{shape}|{letters}")
    out = list(text)
    for part, number in zip((range(half), range(half, len(at))), images):
        for k in reversed(part):
            number, digit = divmod(number, len(sets[k]))
            out[at[k]] = sets[k][digit]
    return "".join(out)


def matching_digits(digits: str, key: bytes, form: str, valid: re.Pattern) -> str:
    """Permute digits among those that are as valid as they are.

    The permutation of all numbers of this length is walked on until it meets one.
    """
    image, wanted = characters(digits, key, form), bool(valid.fullmatch(digits))
    while bool(valid.fullmatch(image)) != wanted:
        image = characters(image, key, form)
    return image


def read_day(value: str) -> tuple[date, str] | None:
    """The day that a text names and its format: year first, else day first where that is a day, else month first."""
    for form in ("%Y-%m-%d",) if "-" in value else ("%d/%m/%Y", "%m/%d/%Y"):
        try:
            return datetime.strptime(value, form).date(), form
        except ValueError:
            continue
    return None


def check_digit(digits: str) -> str:
    """The last digit that makes a card number valid (Luhn)."""
    total = sum(int(d) if k % 2 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits)))
    return str(-total % 10)


def iban_remainder(text: str) -> int:
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97


def pseudonym(kind: str, value: str, key: bytes) -> str | None:
    """The pseudonym of a found value, or None where it isn't valid."""
    if kind == "email":
        name, _, host = value.rpartition("@")
        return f"{characters(name, key, kind)}@{host}"
    if kind == "secret":
        letters = {c.lower() for c in value} - {*DIGITS, "_", "-"}
        return characters(value, key, kind, 6 if letters <= set("abcdef") else 26)
    if kind == "ip":
        parts = [int(p) for p in value.split(".")]
        if max(parts) > 255:
            return None
        a, b = permuted((parts[0] << 8 | parts[1], parts[2] << 8 | parts[3]), (65536, 65536), key, kind)
        return f"{a >> 8}.{a & 255}.{b >> 8}.{b & 255}"
    if kind == "date":
        found = read_day(value)
        if found is None or not 0 <= (number := (found[0] - FIRST_DAY).days) < DAYS:
            return None
        # The network permutes 271 x 271 numbers; walk on until one is a day. Days after the 12th stay so, as
        # only they tell which of day and month comes first. The format has no part in it, so equal days stay equal.
        while True:
            a, b = permuted(divmod(number, 271), (271, 271), key, kind)
            number = a * 271 + b
            if number < DAYS and ((image := FIRST_DAY + timedelta(number)).day > 12) == (found[0].day > 12):
                return image.strftime(found[1])
    if kind == "phone":
        # Separators have no part in the image, and a number without a calling code is an American one.
        digits = re.sub("[^0-9]", "", value)
        code = CALLING_CODE.match(digits)[0] if value[0] == "+" else digits[:-10]
        image = matching_digits(digits[len(code) :], key, f"{kind}{code or 1}", AMERICAN)
        return _spaced(code + image, value)
    if kind == "ssn":
        digits = value.replace("-", "")
        return _spaced(matching_digits(digits, key, kind, SOCIAL_SECURITY), value) if SOCIAL_SECURITY.fullmatch(digits) else None
    if kind == "iban":
        plain = value.replace(" ", "").upper()
        if not 15 <= len(plain) <= 34 or iban_remainder(plain) != 1:
            return None
        image = plain[:2] + "00" + characters(plain[4:], key, kind + plain[:2])
        image = f"{plain[:2]}{98 - iban_remainder(image):02d}{image[4:]}"
        return _spaced(image, value)
    digits = re.sub(r"[ -]", "", value)
    if check_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    image = characters(digits[:-1], key, kind)
    return _spaced(image + check_digit(image), value)


def _spaced(image: str, value: str) -> str:
    """Put the separators of ``value`` back."""
    rest = iter(image)
    return "".join(next(rest) if c.isalnum() else c for c in value)


def replace_private(text: str, key: bytes) -> tuple[str, list[tuple[str, int, int]]]:
    """The text with pseudonyms, and the kind, begin and end of each value in the original text."""
    if not MAY_HOLD.search(text):
        return text, []
    known, out, spans, at, found = _known(key), [], [], 0, PRIVATE.search(text)
    while found:
        kind = found.lastgroup
        begin, end = found.span(kind)
        image = known(kind, found[kind])
        if image is not None:
            out += [text[at:begin], image]
            spans.append((kind, begin, end))
            at = end
        # A value that isn't valid may still hold the begin of one that is.
        found = PRIVATE.search(text, begin + 1 if image is None else end)
    return "".join([*out, text[at:]]), spans


@lru_cache(maxsize=2)
def _known(key: bytes):
    return lru_cache(maxsize=20_000)(lambda kind, value: pseudonym(kind, value, key))


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("begin", pa.int32()), ("end", pa.int32())]))


def without_private(text: Column, key: str) -> Column:
    """A struct of the text with pseudonyms and of ``private``: kind, begin and end of each value.

    Covers e-mail names, access tokens, IPv4 addresses, dates, phone numbers (international and
    American ones), social security numbers, IBANs and card numbers. Numbers that fail their check
    stay as they are, and equal ones get equal pseudonyms in any spelling. Positions count characters of the original text. A null text stays null and an
    empty one empty, without values.
    """
    secret = hashlib.blake2b(key.encode(), digest_size=32).digest()

    @F.arrow_udf("struct<text: string, private: array<struct<kind: string, begin: int, end: int>>>")
    def replaced(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = batch.to_pylist()
            rows = [replace_private(t or "", secret) for t in texts]
            new = pa.array([None if t is None else r[0] for t, r in zip(texts, rows)], pa.string())
            spans = pa.array([[dict(zip(("kind", "begin", "end"), s)) for s in r[1]] for r in rows], SPANS)
            yield pa.StructArray.from_arrays([new, spans], ["text", "private"])

    return replaced(text)


def pseudonymize(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace personal data in whole texts and add ``private``, or replace a column of that name."""
    kept = [c for c in docs.columns if c.lower() != "private"]
    rows = docs.select(*kept, without_private(F.col(text), key).alias("_new"))
    return rows.select(*(F.col("_new.text").alias(c) if c == text else c for c in kept), "_new.private")
