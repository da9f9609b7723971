"""The cleaning recipe as SQL text, for views that are readable by name from any session.

A view stores no data: each read cleans the raw table as it stands at that moment. The text says
what ``operators.recipe.stage`` does: filter on the raw key, trim, read dates, drop rows
whose required date is unreadable, read numbers strictly, keep one row per key.
"""

from __future__ import annotations

from pyspark.sql.types import IntegralType

from mercadito.functions.text import DECIMAL_SHAPE, INTEGER_SHAPE, WHITESPACE_CHARS, YMD_SHAPE
from mercadito.operators.recipe import SourceSpec

# Amounts of a staged sales line, as in staging.with_amounts.
SALES_AMOUNTS = """
SELECT *, CAST(round(monto_bruto * (1BD - descuento), 2) AS DECIMAL(18,2)) AS monto_neto
FROM (SELECT *, CAST(CAST(cantidad AS DECIMAL(19,0)) * precio_unitario AS DECIMAL(20,4)) AS monto_bruto FROM ({staged}))
"""


def staging_view(spec: SourceSpec, raw_table: str, derive: str | None = None) -> str:
    """SQL that gives the staged rows of ``raw_table``; ``derive`` wraps it to add columns."""
    cleaned = {*spec.text, *spec.numbers, *spec.dates}
    trimmed = ", ".join(
        f"trim(BOTH '{WHITESPACE_CHARS}' FROM {c}) AS {c}" if c in cleaned else c for c in spec.staged_columns
    )
    dated = ", ".join(
        f"CASE WHEN {c} RLIKE '{YMD_SHAPE}' THEN try_to_date({c}, 'yyyy-M-d') END AS {c}" if c in spec.dates else c
        for c in spec.staged_columns
    )
    typed = ", ".join(_number(spec, c) if c in spec.numbers else c for c in spec.staged_columns)
    order = ", ".join(f"{c} ASC NULLS LAST" for c in spec.staged_columns if c != spec.key)
    readable = f"WHERE {spec.required_date} IS NOT NULL" if spec.required_date else ""
    staged = f"""
SELECT {', '.join(spec.staged_columns)}
FROM (SELECT *, row_number() OVER (PARTITION BY {spec.key} ORDER BY {order}) AS _keep
      FROM (SELECT {typed}
            FROM (SELECT {dated} FROM (SELECT {trimmed} FROM {raw_table} WHERE {spec.key} IS NOT NULL))
            {readable}))
WHERE _keep = 1
"""
    return derive.format(staged=staged) if derive else staged


def _number(spec: SourceSpec, column: str) -> str:
    kind = spec.numbers[column]
    shape = INTEGER_SHAPE if isinstance(kind, IntegralType) else DECIMAL_SHAPE
    read = f"try_cast({column} AS {kind.simpleString()})"
    return (
        f"CASE WHEN {column} IS NULL OR {column} = '' THEN NULL "
        f"WHEN {column} RLIKE '{shape}' AND {read} IS NOT NULL THEN {read} "
        f"ELSE raise_error(concat('unreadable number in {spec.name}.{column}: ', {column})) END AS {column}"
    )
