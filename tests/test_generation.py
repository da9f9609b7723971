"""Generated sources: repeatable, within their domains, and lossless through the rebuild."""

from __future__ import annotations

import uuid
from decimal import Decimal

from pyspark.sql import functions as F

from mercadito import jobs
from mercadito.plans import generate
from mercadito.plans.synthetic import build_from_generated
from mercadito.sources.store import Lakehouse


def test_same_parameters_give_the_same_rows_whatever_the_partitioning(spark):
    a = generate.gen_products(spark, 300, seed=7)
    b = generate.gen_products(spark, 300, seed=7).repartition(5)
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    c = generate.gen_products(spark, 300, seed=8)
    assert not a.exceptAll(c).isEmpty()


def test_products_and_customers_stay_in_their_domains(spark):
    products = generate.gen_products(spark, 500).collect()
    assert [r["product_id"] for r in products[:2]] == ["P0001", "P0002"]
    for r in products:
        assert r["subcategoria"] in generate.CATEGORIES[r["categoria"]]
        assert r["marca"] in generate.BRANDS
        assert Decimal("5") <= Decimal(r["costo_unitario"]) <= Decimal("800")
        assert r["nombre"].startswith(r["subcategoria"] + " ")
    customers = generate.gen_customers(spark, 800).collect()
    assert customers[0]["customer_id"] == "C00001" and customers[0]["nombre"] == "Cliente 1"
    dates = sorted(r["fecha_registro"] for r in customers)
    assert "2021-01-01" <= dates[0] and dates[-1] <= "2024-01-01"
    assert {r["ciudad"] for r in customers} == set(generate.CITIES)


def test_sales_reference_existing_rows_and_price_within_factor(spark):
    products = generate.gen_products(spark, 50)
    customers = generate.gen_customers(spark, 80)
    sales = generate.gen_sales(products, customers, 5000)
    assert sales.count() == 5000
    assert sales.select("order_id").distinct().count() == 5000
    joined = sales.join(products.select("product_id", "costo_unitario"), "product_id")
    assert joined.count() == 5000
    assert sales.join(customers, "customer_id", "left_anti").count() == 0
    ratio = F.col("precio_unitario").cast("double") / F.col("costo_unitario").cast("double")
    low, high = joined.agg(F.min(ratio), F.max(ratio)).first()
    assert 1.19 <= low and high <= 2.51
    shares = {r["descuento"]: r["count"] for r in sales.groupBy("descuento").count().collect()}
    assert set(shares) == {"0", "0.05", "0.10", "0.15", "0.30"}
    assert 0.38 < shares["0"] / 5000 < 0.48
    days = sales.agg(F.min("fecha"), F.max("fecha")).first()
    assert "2024-01-01" <= days[0] and days[1] <= "2025-12-31"


def test_generated_sources_have_their_least_sizes(spark, small_dir):
    assert jobs.generate_products(spark, small_dir).count() == 200
    assert jobs.generate_customers(spark, small_dir).count() == 5_000
    assert jobs.generate_sales(spark, small_dir).count() == 300_000


def test_synthetic_rebuild_loses_nothing(spark, tmp_path):
    store = Lakehouse(spark, str(tmp_path / "synthetic"), prefix=f"s{uuid.uuid4().hex[:6]}_")
    counts = {(r["capa"], r["tabla"]): r["filas"] for r in build_from_generated(store, 40, 60, 900).collect()}
    assert counts[("staging", "stg_ventas")] == counts[("analytics", "fact_ventas")] == 900
    assert counts[("analytics", "dim_producto")] == 40 and counts[("analytics", "dim_cliente")] == 60
    assert counts[("analytics", "dim_fecha")] == 731
