"""Cleaning and parsing of raw text fields.

Raw sources keep every field as nullable text. Staging trims it, reads dates
leniently (an unreadable date becomes NULL) and reads numbers strictly (an
unreadable number on a kept row stops the job), so bad money never slips through
as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType

# Unicode white space: ASCII controls \t \n \v \f \r, NEL, every space separator
# (Zs: space, no-break space, en/em spaces, ideographic space...) and the line and
# paragraph separators. The class is written so Java regex and RE2 read it alike.
WHITESPACE = r"[\t\n\x{0B}\f\r\x{85}\p{Zs}\x{2028}\x{2029}]"
TRIM_PATTERN = f"^{WHITESPACE}+|{WHITESPACE}+$"

# The same characters listed one by one: the space separators are U+0020, U+00A0,
# U+1680, U+2000 to U+200A, U+202F, U+205F and U+3000. Trimming with this set is
# equivalent to the pattern above and much cheaper than a regular expression.
_SPACE_SEPARATORS = [0x20, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x202F, 0x205F, 0x3000]
WHITESPACE_CHARS = "".join(chr(c) for c in [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x85, *_SPACE_SEPARATORS, 0x2028, 0x2029])

# A calendar date written year-month-day: four-digit year, one- or two-digit month and day.
YMD_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"

# Plain decimal text: optional sign, digits, at most one decimal point; no separators,
# symbols or exponent. Integers allow no decimal point.
DECIMAL_SHAPE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
INTEGER_SHAPE = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Strip surrounding Unicode white space; case and inner text are kept.

    Most values begin and end with a visible ASCII character. They are told by two comparisons, which cost far less than
    trimming with a set of characters.
    """
    text = _col(c)
    visible = lambda char: (char >= "!") & (char <= "~")
    tidy = visible(F.substring(text, 1, 1)) & visible(F.substring(text, -1, 1))
    return F.when(tidy, text).otherwise(F.trim(text, F.lit(WHITESPACE_CHARS)))


def parse_ymd(c: Column | str, trim: bool = True) -> Column:
    """Read year-month-day text as a date; NULL when it is not a real calendar date.

    Pass ``trim=False`` when the text was already cleaned.
    """
    text = clean_text(c) if trim else _col(c)
    # Text of this shape can be cast, which is faster than a date pattern.
    return F.when(text.rlike(YMD_SHAPE), text.try_cast("date"))


def _shape(dtype: DataType) -> str:
    return INTEGER_SHAPE if isinstance(dtype, IntegralType) else DECIMAL_SHAPE


def is_readable_number(c: Column | str, dtype: DataType) -> Column:
    """True when the text is NULL, empty, or a plain number that fits ``dtype``.

    Most values need no trimming, which costs more than the test, so they are first tried as they are.
    """
    fits = lambda text: text.rlike(_shape(dtype)) & text.try_cast(dtype).isNotNull()
    raw, text = _col(c), clean_text(c)
    return raw.isNull() | fits(raw) | (text == "") | fits(text)


def strict_number(c: Column | str, dtype: DataType, label: str, trim: bool = True) -> Column:
    """Cast text to ``dtype``; NULL or empty gives NULL, unreadable text fails the job.

    Pass ``trim=False`` when the text was already cleaned.
    """
    if not isinstance(dtype, (DecimalType, IntegralType)):
        raise TypeError(f"strict_number handles integral and decimal types, not {dtype}")
    raw = _col(c)
    text = clean_text(raw) if trim else raw
    return (
        F.when(text.isNull() | (text == ""), F.lit(None).cast(dtype))
        .when(text.rlike(_shape(dtype)) & text.try_cast(dtype).isNotNull(), text.try_cast(dtype))
        .otherwise(F.raise_error(F.concat(F.lit(f"unreadable number in {label}: '"), raw, F.lit("'"))))
    )
