"""Column profiles against a plain count, and one spelling per label."""

from __future__ import annotations

import re
import uuid
from collections import Counter
from datetime import date

from mercadito import jobs
from mercadito.functions.text import WHITESPACE_CHARS
from mercadito.jobs import Sources
from mercadito.plans.profiles import LABELS, conform_labels, profile_columns
from mercadito.sources.store import Lakehouse


def is_day(text: str) -> bool:
    found = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", text)
    try:
        return bool(found and date(*map(int, found.groups())))
    except ValueError:
        return False


def test_profile_equals_a_plain_count(spark, odd_dir):
    source = jobs.Sources(spark, odd_dir)
    found = {(r.tabla, r.columna): tuple(r)[2:] for r in jobs.profile_sources(spark, odd_dir).collect()}
    expected = {}
    for name, table in source.raw_tables.items():
        rows = table.collect()
        for column in (c for c in table.columns if c != "cargado_en"):
            values = [r[column] for r in rows if r[column] is not None]
            bare = [v.strip(WHITESPACE_CHARS) for v in values]
            top = min(Counter(values).items(), key=lambda x: (-x[1], x[0]), default=(None, 0))
            expected[name, column] = (
                len(rows), len(rows) - len(values), bare.count(""), sum(b not in ("", v) for b, v in zip(bare, values)),
                len(set(values)), max(map(len, values), default=None),
                sum(bool(re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", b)) for b in bare), sum(map(is_day, bare)), *top,
            )
    assert found == expected


def test_profile_of_a_table_without_rows(spark):
    rows = profile_columns(spark.createDataFrame([], "a string, b string, n int"), "t").collect()
    assert sorted(map(tuple, rows)) == [("t", c, 0, 0, 0, 0, 0, None, 0, 0, None, 0) for c in "ab"]


def test_labels_get_their_most_frequent_spelling(spark, tmp_path):
    # Labels made up for the test; the last Bogotá is written with a combining accent.
    cities = ["Bogotá", "Bogotá", "BOGOTA", "Bogota\u0301", "Peña", "Pena", "San  José", "san jose", "", None]
    staged = {
        "clientes": spark.createDataFrame([(str(i), c, "Hogar") for i, c in enumerate(cities)], "customer_id string, ciudad string, segmento string"),
        "ventas": spark.createDataFrame([("1", "Web"), ("2", "web")], "order_id string, canal string"),
        "productos": spark.createDataFrame([("1", "a", None, "A")], "product_id string, categoria string, subcategoria string, marca string"),
    }
    store = Lakehouse(spark, str(tmp_path), prefix=f"t{uuid.uuid4().hex[:6]}_")
    found = {(r.columna, r.valor): (r.filas, r.etiqueta) for r in conform_labels(store, staged).collect()}
    chosen = {"BOGOTA": "Bogotá", "Bogota\u0301": "Bogotá", "san jose": "San  José"}
    assert found == {("ciudad", c): (cities.count(c), chosen.get(c, c)) for c in cities if c is not None} | {
        ("segmento", "Hogar"): (10, "Hogar"), ("canal", "Web"): (1, "Web"), ("canal", "web"): (1, "Web"),
        ("categoria", "a"): (1, "a"), ("marca", "A"): (1, "A"),
    }
    copies = {name: store.read("staging", f"{name}_uniforme") for name in LABELS}
    assert sorted((int(r.customer_id), r.ciudad) for r in copies["clientes"].collect()) == [(i, chosen.get(c, c)) for i, c in enumerate(cities)]
    again = conform_labels(Lakehouse(spark, str(tmp_path / "again"), prefix=f"t{uuid.uuid4().hex[:6]}_"), copies)
    assert again.where("valor != etiqueta").isEmpty()


def test_tasks_read_little_unless_the_session_says_otherwise(spark, small_dir):
    session, own = spark.newSession(), spark.newSession()
    own.conf.set("spark.sql.files.maxPartitionBytes", "8m")
    for each in (session, own):
        Sources(each, small_dir)
    assert [each.conf.get("spark.sql.files.maxPartitionBytes") for each in (session, own)] == ["32m", "8m"]
