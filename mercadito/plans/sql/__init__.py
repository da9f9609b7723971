"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file is written against the staged tables (``stg_productos``,
``stg_clientes``, ``stg_ventas``), the kept raw rows before deduplication
(``typed_ventas``, ``typed_clientes``) and the default calendar (``dim_fecha``),
which are themselves SQL over the raw tables ``productos``, ``clientes`` and ``ventas``.
``reference_sql`` puts the needed definitions in front of a query so it runs
directly over the raw tables. The tests compare every query with its SQL.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent
# Shared definitions, each after the ones it uses.
_BASES = ("typed_ventas", "typed_clientes", "stg_productos", "stg_clientes", "stg_ventas", "dim_fecha")


@cache
def _text(name: str) -> str:
    lines = (_HERE / f"{name}.sql").read_text(encoding="utf-8").splitlines()
    return "\n".join(line for line in lines if not line.startswith("--")).strip()


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in _BASES)


def reference_sql(name: str) -> str:
    """The query's SQL, runnable over the raw tables."""
    body = _text(name)
    used: set[str] = set()
    pending = [body]
    while pending:
        text = pending.pop()
        for base in _BASES:
            if base not in used and base in text:
                used.add(base)
                pending.append(_text(base))
    if not used:
        return body
    ctes = ",\n".join(f"{b} AS (\n{_text(b)}\n)" for b in _BASES if b in used)
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"
