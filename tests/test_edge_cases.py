"""Hand-checkable cases: small made-up sources with padding, repeats, bad dates and orphans."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mercadito.functions.text import WHITESPACE_CHARS, clean_text, parse_ymd
from mercadito.plans import kpis
from mercadito.plans.staging import stage_customers, stage_products, stage_sales
from mercadito.sources.raw import RAW_SOURCES, load_raw_csv

# Made-up sources for the tests; an empty field is NULL and quotes keep padding.
PRODUCTS_CSV = """product_id,nombre,categoria,subcategoria,costo_unitario,marca
P1,Kettle,Hogar,Cocina,6.00,Acme
" P1 ",Kettle,Hogar,Cocina,7.00,Acme
P2,Boot," Moda ",Calzado,2.5,Stark
,Ghost,Moda,Mujer,1,Acme
"""
CUSTOMERS_CSV = """customer_id,nombre,ciudad,segmento,fecha_registro
C1,Uno,Quito,VIP,2023-05-01
C2,Dos,Manta,Retail,01/05/2023
C3,Tres,Cuenca,Mayorista,2022-01-01
"""
SALES_CSV = """order_id,fecha,customer_id,product_id,cantidad,precio_unitario,descuento,canal
O1,2025-01-01,C1,P1,1,10.05,0.5,App
" O1 ",2025-01-02,C1,P1,9,10.05,0,App
O2,2025-02-30,C2,P1,5,10,0,Online
O2,2025-03-31,C2,P1,2,10,0,Online
O3,2025-01-15,C1,P1,3,10,,App
O4,2024-02-29,C2,P2,4,5,1,Teléfono
O5,2025-04-01,C9,P9,1,7,0,Tienda
O6,2026-01-01,C1,P1,1,14.97,0,Online
,2025-01-01,C1,P1,1,1,0,App
"""


def _write(tmp_path, name, text):
    path = tmp_path / f"{name}.csv"
    path.write_text(text, encoding="utf-8")
    return str(path)


@pytest.fixture()
def star(spark, tmp_path):
    raw = {
        "productos": load_raw_csv(spark, _write(tmp_path, "p", PRODUCTS_CSV), RAW_SOURCES["productos"]),
        "clientes": load_raw_csv(spark, _write(tmp_path, "c", CUSTOMERS_CSV), RAW_SOURCES["clientes"]),
        "ventas": load_raw_csv(spark, _write(tmp_path, "v", SALES_CSV), RAW_SOURCES["ventas"]),
    }
    return {
        "products": stage_products(raw["productos"]),
        "customers": stage_customers(raw["clientes"]),
        "fact": stage_sales(raw["ventas"]),
    }


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_staged_counts_and_survivors(star):
    products = {r["product_id"]: r for r in star["products"].collect()}
    assert sorted(products) == ["P1", "P2"]
    assert products["P1"]["costo_unitario"] == Decimal("6.0000")
    assert products["P2"]["categoria"] == "Moda"
    customers = {r["customer_id"]: r for r in star["customers"].collect()}
    assert sorted(customers) == ["C1", "C2", "C3"]
    assert customers["C2"]["fecha_registro"] is None
    fact = {r["order_id"]: r for r in star["fact"].collect()}
    assert sorted(fact) == ["O1", "O2", "O3", "O4", "O5", "O6"]
    assert str(fact["O2"]["fecha"]) == "2025-03-31"


def test_net_amounts_round_half_away_from_zero(star):
    net = dict(rows(star["fact"], "order_id", "monto_neto"))
    assert net == {
        "O1": Decimal("5.03"),
        "O2": Decimal("20.00"),
        "O3": None,
        "O4": Decimal("0.00"),
        "O5": Decimal("7.00"),
        "O6": Decimal("14.97"),
    }


def test_monthly_sales(star):
    got = rows(kpis.monthly_sales(star["fact"]), "anio", "mes", "num_ordenes", "ventas_netas", "ticket_promedio")
    assert got == [
        (2024, 2, 1, Decimal("0.00"), Decimal("0.00")),
        (2025, 1, 2, Decimal("5.03"), Decimal("5.03")),
        (2025, 3, 1, Decimal("20.00"), Decimal("20.00")),
        (2025, 4, 1, Decimal("7.00"), Decimal("7.00")),
    ]


def test_category_margin_is_a_sum_of_line_margins(star):
    got = rows(kpis.category_margin(star["fact"], star["products"]), "categoria", "ventas_netas", "costo_total", "margen", "margen_pct")
    assert got == [
        ("Hogar", Decimal("40.00"), Decimal("42.00"), Decimal("16.00"), Decimal("40.0")),
        ("Moda", Decimal("0.00"), Decimal("10.00"), Decimal("-10.00"), None),
    ]


def test_channel_sales_keep_orphans(star):
    got = rows(kpis.channel_sales(star["fact"]), "canal", "num_ordenes", "ventas_netas", "ticket_promedio")
    assert got == [
        ("Online", 2, Decimal("34.97"), Decimal("17.49")),
        ("Tienda", 1, Decimal("7.00"), Decimal("7.00")),
        ("App", 2, Decimal("5.03"), Decimal("5.03")),
        ("Teléfono", 1, Decimal("0.00"), Decimal("0.00")),
    ]


def test_segment_sales_and_top_customers(star):
    segments = rows(kpis.segment_sales(star["fact"], star["customers"]), "segmento", "clientes_activos", "ventas_netas")
    assert sorted(segments) == [("Retail", 1, Decimal("20.00")), ("VIP", 1, Decimal("20.00"))]
    top = rows(kpis.top_customers(star["fact"], star["customers"]), "customer_id", "valor_total")
    assert top == [("C1", Decimal("20.00")), ("C2", Decimal("20.00"))]


def test_channel_sales_in_range_includes_both_ends(star):
    got = rows(kpis.channel_sales_in_range(star["fact"], "2025-01-01", "2025-03-31"), "canal", "ventas")
    assert sorted(got) == [("App", Decimal("5.03")), ("Online", Decimal("20.00"))]


def test_unreadable_number_on_kept_row_fails(spark, tmp_path):
    bad = SALES_CSV.replace("O4,2024-02-29,C2,P2,4,", "O4,2024-02-29,C2,P2,abc,")
    raw = load_raw_csv(spark, _write(tmp_path, "bad", bad), RAW_SOURCES["ventas"])
    with pytest.raises(Exception, match="unreadable number"):
        stage_sales(raw).collect()


def test_unreadable_number_on_dropped_row_is_ignored(spark, tmp_path):
    dropped = SALES_CSV.replace("O2,2025-02-30,C2,P1,5,", "O2,2025-02-30,C2,P1,3.5,").replace(
        ",2025-01-01,C1,P1,1,1,0,App", ",2025-01-01,C1,P1,abc,1,0,App"
    )
    raw = load_raw_csv(spark, _write(tmp_path, "dropped", dropped), RAW_SOURCES["ventas"])
    assert stage_sales(raw).count() == 6


def test_blank_key_survives_and_odd_padding_merges(spark):
    # Made-up keys: one of spaces only, one padded with a tab, one with a no-break space.
    raw = spark.createDataFrame(
        [("   ", "a", None, None, "1", None), ("\tP7", "b", None, None, "2", None), ("P7 ", "c", None, None, "3", None)],
        "product_id string, nombre string, categoria string, subcategoria string, costo_unitario string, marca string",
    )
    got = sorted(rows(stage_products(raw), "product_id", "nombre"))
    assert got == [("", "a"), ("P7", "b")]


def test_ragged_csv_row_fails_the_load(spark, tmp_path):
    ragged = CUSTOMERS_CSV + "C4,Cuatro,Quito\n"
    raw = load_raw_csv(spark, _write(tmp_path, "ragged", ragged), RAW_SOURCES["clientes"])
    with pytest.raises(Exception):
        raw.select("customer_id", "fecha_registro").collect()


def test_header_only_sources_give_empty_kpis(spark, tmp_path):
    raw = load_raw_csv(spark, _write(tmp_path, "empty", SALES_CSV.splitlines()[0] + "\n"), RAW_SOURCES["ventas"])
    fact = stage_sales(raw)
    assert fact.count() == 0
    assert kpis.monthly_sales(fact).count() == 0
    assert kpis.channel_sales(fact).count() == 0


def test_scan_cost_pairs(spark):
    from mercadito.plans.cost import scan_cost_report

    log = spark.createDataFrame(
        [
            ("a", "DONE", "analytics.fact_ventas", 90),
            ("a", "DONE", "analytics.fact_ventas_flat", 731),
            ("b", "DONE", "analytics.fact_ventas", 0),
            ("b", "DONE", "analytics.fact_ventas_flat", 0),
            ("c", "DONE", "analytics.fact_ventas", 1024**4),
            ("c", "ERROR", "analytics.fact_ventas_flat", None),
        ],
        "etiqueta string, estado string, tabla string, bytes_procesados bigint",
    )
    got = {r["etiqueta"]: r for r in scan_cost_report(log).collect()}
    assert got["a"]["ahorro_pct"] == 87.7
    assert got["b"]["ahorro_pct"] is None
    assert got["c"]["costo_a_usd"] == 6.25
    assert got["c"]["bytes_b"] == 0


def test_exact_rounding_of_ratios(spark):
    from mercadito.functions.money import round_ratio

    df = spark.createDataFrame(
        [(Decimal("34.97"), 2), (Decimal("-34.97"), 2), (Decimal("0.01"), 3), (Decimal("1.00"), 0)],
        "s decimal(38,2), n bigint",
    )
    got = [r[0] for r in df.select(round_ratio(F.col("s"), F.col("n"), 2)).collect()]
    assert got == [Decimal("17.49"), Decimal("-17.49"), Decimal("0.00"), None]


def test_only_white_space_at_the_ends_is_stripped(spark):
    chars = [*WHITESPACE_CHARS, *"a!~\x7f\x00é中😀\u200b"]
    texts = ["", *chars, *[a + b for a in chars for b in chars], *[f"{a}x y{b}" for a in chars for b in chars], None]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", clean_text("t").alias("clean")).collect()
    assert all(r.clean == (r.t if r.t is None else r.t.strip(WHITESPACE_CHARS)) for r in found)


def test_dates_are_read_without_a_date_pattern(spark):
    """A date pattern takes several times as long as a cast, on every line of the sales."""
    texts = {"2024-02-29": date(2024, 2, 29), "2024-2-9": date(2024, 2, 9), "2023-02-29": None, "2024-13-01": None, "2024-01": None}
    read = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_ymd("t").alias("day"))
    assert {r.t: r.day for r in read.collect()} == texts
    assert "yyyy" not in read._jdf.queryExecution().optimizedPlan().toString()
