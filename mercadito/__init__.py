"""Retail ELT on Spark: raw sources -> staging -> star schema -> KPIs.

The package is organised by role:

* ``functions``  - column expressions (cleaning, strict casts, money arithmetic, seeded draws)
* ``operators``  - reusable DataFrame -> DataFrame building blocks (dedupe, star joins, top-k)
* ``sources``    - readers, writers and the layered table store
* ``plans``      - the retail model built from them: staging, star, KPIs, reports, audits
* ``streaming``  - Structured Streaming versions of staging and the sales aggregates
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
