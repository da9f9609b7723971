"""Web events as a source of their own: landed as they are, with a cleaned staging view."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mercadito.functions.text import WHITESPACE_CHARS
from mercadito.sources.store import Lakehouse, TableSpec

RAW_EVENTS = TableSpec("raw", "eventos")
VIEW = "stg_eventos"

# One row per event: the least by the other columns. Parquet keeps NaN above every number.
STAGED_EVENTS = """
SELECT event_id, CAST(ts AS DATE) AS fecha, ts, user_id, event_type, value, props
FROM (SELECT *, row_number() OVER (
          PARTITION BY event_id
          ORDER BY ts, user_id ASC NULLS LAST, event_type ASC NULLS LAST, value ASC NULLS LAST, props ASC NULLS LAST) AS _keep
      FROM (SELECT event_id, ts, user_id, trim(BOTH '{white}' FROM event_type) AS event_type, value, props
            FROM {raw} WHERE event_id IS NOT NULL AND ts IS NOT NULL))
WHERE _keep = 1
"""


def add_events_source(store: Lakehouse, events: DataFrame) -> DataFrame:
    """Land events unchanged, publish their staging view and return its rows.

    Other tables and views are not touched. A rerun replaces the raw table.
    """
    store.write_table(events, RAW_EVENTS)
    raw = store.qualified(RAW_EVENTS.layer, RAW_EVENTS.name)
    return store.publish_view("staging", VIEW, STAGED_EVENTS.format(white=WHITESPACE_CHARS, raw=raw))
