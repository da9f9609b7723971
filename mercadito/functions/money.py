"""Exact money arithmetic.

Amounts are decimals sized so that the net amount of a line is computed without
loss: price and cost DECIMAL(18,4), discount DECIMAL(5,4), gross DECIMAL(20,4),
net DECIMAL(18,2). Sums stay exact and are rounded once, half away from zero.
Averages and percentages are rounded from the exact quotient, never from a
pre-rounded one.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

PRICE = DecimalType(18, 4)
DISCOUNT = DecimalType(5, 4)
GROSS = DecimalType(20, 4)
NET = DecimalType(18, 2)
MONEY = DecimalType(38, 2)
PCT = DecimalType(38, 1)

# Every staged amount has at most this many decimals, so multiplying by 10**6 makes
# it a whole number without loss.
_SCALE_SHIFT = 6


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def gross_amount(quantity: Column | str, price: Column | str) -> Column:
    """quantity x unit price, exact; NULL when either is NULL."""
    return (_col(quantity).cast(DecimalType(19, 0)) * _col(price)).cast(GROSS)


def net_amount(gross: Column | str, discount: Column | str) -> Column:
    """gross x (1 - discount), rounded per line to 2 places half away from zero."""
    factor = F.lit(Decimal(1)) - _col(discount)
    return F.round(_col(gross) * factor, 2).cast(NET)


def money_total(c: Column | str) -> Column:
    """Aggregate: exact sum rounded to 2 places; NULL when every value is NULL."""
    return F.round(F.sum(_col(c)), 2).cast(MONEY)


def _whole(c: Column) -> Column:
    return (c * F.lit(10**_SCALE_SHIFT)).cast(DecimalType(38, 0))


def round_ratio(numerator: Column | str, denominator: Column | str, places: int, factor: int = 1) -> Column:
    """numerator / denominator x factor, rounded to ``places`` half away from zero.

    Computed on whole numbers so the rounding is exact. NULL when either side is
    NULL or the denominator is zero.
    """
    a = _whole(_col(numerator)) * F.lit(factor * 10**places)
    b = _whole(_col(denominator))
    a_abs, b_abs = F.abs(a), F.abs(b)
    # floor((2|a| + |b|) / (2|b|)) is |a/b| rounded half up; the sign is put back after.
    x, y = a_abs * 2 + b_abs, b_abs * 2
    magnitude = (x - x % y) / y
    sign = F.when((a < 0) != (b < 0), F.lit(-1)).otherwise(F.lit(1))
    unit = F.lit(Decimal(1).scaleb(-places)) if places > 0 else F.lit(Decimal(1))
    value = (magnitude.cast(DecimalType(38, 0)) * sign * unit).cast(DecimalType(38, places))
    return F.when(b.isNull() | a.isNull() | (b == 0), F.lit(None).cast(DecimalType(38, places))).otherwise(value)
