"""Column expressions shared by every stage of the job."""

from mercadito.functions.money import (
    DISCOUNT,
    GROSS,
    MONEY,
    NET,
    PCT,
    PRICE,
    gross_amount,
    money_total,
    net_amount,
    round_ratio,
)
from mercadito.functions.text import (
    clean_text,
    is_readable_number,
    parse_ymd,
    strict_number,
)

__all__ = [
    "DISCOUNT",
    "GROSS",
    "MONEY",
    "NET",
    "PCT",
    "PRICE",
    "clean_text",
    "gross_amount",
    "is_readable_number",
    "money_total",
    "net_amount",
    "parse_ymd",
    "round_ratio",
    "strict_number",
]
