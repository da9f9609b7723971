"""Runnable jobs: each reads the landed source tables in a folder and returns a DataFrame.

``source_dir`` holds ``productos.parquet``, ``clientes.parquet``,
``ventas.parquet`` and ``registro_consultas.parquet``. Jobs that only compute
build their plan lazily from the raw tables (staging is a view, so the star's rows
are the staged rows); jobs that store tables write them below the session's
shared folder (``spark.checkpoint.dir``) in a new store per run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercadito import __version__
from mercadito.operators import recipe
from mercadito.plans import analytics, audits, baskets, cost, cube, custom, events, generate, incremental, kpis, pipeline
from mercadito.plans import profiles, quality, reports, staging, star, synthetic
from mercadito.plans.staging import CUSTOMERS, PRODUCTS, SALES_WITH_LINEAGE
from mercadito.plans.staging import stage_customers, stage_products, stage_sales
from mercadito.plans.star import fact_rows
from mercadito.session import bound_scans, configure, run_folder, written_once
from mercadito.sources.raw import read_raw_parquet
from mercadito.sources.snapshots import snapshot
from mercadito.sources.store import Lakehouse

# Date range of the scan-cost comparison: one quarter of the two years of sales.
RANGE_START = "2025-01-01"
RANGE_END = "2025-03-31"


# Session setting that names a lasting folder for snapshots of staged tables. Without it nothing is kept.
SNAPSHOT_FOLDER = "spark.mercadito.snapshotFolder"


class Sources:
    """The landed raw tables of one folder and their lazily staged forms.

    With a snapshot folder set, a table is staged once and read from there while its files stay the same.
    """

    def __init__(self, spark: SparkSession, source_dir: str) -> None:
        self.spark = bound_scans(configure(spark))
        self.folder = source_dir.rstrip("/")

    def raw(self, name: str) -> DataFrame:
        return read_raw_parquet(self.spark, self.folder, name)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def _staged(self, name: str, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
        folder = self.spark.conf.get(SNAPSHOT_FOLDER, None)
        if not folder:
            return stage(self.raw(name))
        source, label = f"{self.folder}/{name}.parquet", f"{name}-{__version__}"
        return snapshot(self.spark, source, folder, label, lambda: stage(self.raw(name)))

    @cached_property
    def products(self) -> DataFrame:
        return self._staged("productos", stage_products)

    @cached_property
    def customers(self) -> DataFrame:
        return self._staged("clientes", stage_customers)

    @cached_property
    def sales(self) -> DataFrame:
        return self._staged("ventas", stage_sales)

    @cached_property
    def fact(self) -> DataFrame:
        return fact_rows(self.sales)

    @cached_property
    def raw_tables(self) -> dict[str, DataFrame]:
        return {n: self.raw(n) for n in pipeline.RAW_NAMES}

    def new_store(self) -> Lakehouse:
        """An empty table store for one run, below the session's shared folder."""
        return Lakehouse(self.spark, run_folder(self.spark, "store"), prefix=f"run{uuid.uuid4().hex[:8]}_")

    def built_store(self) -> Lakehouse:
        """A store holding the whole rebuilt star."""
        store = self.new_store()
        pipeline.rebuild_star(store, self.raw_tables).collect()
        return store


# -- staging -------------------------------------------------------------------------


def stage_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Sources(spark, source_dir).products


def stage_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Sources(spark, source_dir).customers


def stage_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return Sources(spark, source_dir).sales


# -- KPIs over the star ---------------------------------------------------------------


def kpi_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.monthly_sales(Sources(spark, source_dir).fact)


def kpi_quarterly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.quarterly_sales(Sources(spark, source_dir).fact)


def kpi_weekday_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.weekday_sales(Sources(spark, source_dir).fact)


def kpi_channel_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.channel_monthly(Sources(spark, source_dir).fact)


def kpi_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.daily_sales(Sources(spark, source_dir).fact)


def kpi_ytd_running_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.ytd_running_sales(kpis.monthly_sales(Sources(spark, source_dir).fact))


def kpi_monthly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.monthly_growth(kpis.monthly_sales(Sources(spark, source_dir).fact))


def kpi_channel_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.channel_sales(Sources(spark, source_dir).fact)


def kpi_channel_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.channel_share(Sources(spark, source_dir).fact)


def kpi_discount_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.discount_levels(Sources(spark, source_dir).fact)


def customer_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpis.customer_summary(Sources(spark, source_dir).fact)


def kpi_segment_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return kpis.segment_sales(s.fact, s.customers)


def kpi_city_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return kpis.city_sales(s.fact, s.customers)


def kpi_segment_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return kpis.segment_channel(s.fact, s.customers)


def kpi_signup_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return kpis.signup_cohorts(s.fact, s.customers)


def kpi_top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return kpis.top_customers(s.fact, s.customers)


def inactive_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return kpis.inactive_customers(s.fact, s.customers)


def kpi_category_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return kpis.category_margin(s.fact, s.products)


def kpi_brand_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return kpis.brand_margin(s.fact, s.products)


def kpi_subcategory_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return kpis.subcategory_margin(s.fact, s.products)


def kpi_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return kpis.top_products(s.fact, s.products)


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return kpis.top_products_per_category(s.fact, s.products)


def products_never_sold(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return kpis.products_never_sold(s.fact, s.products)


def kpi_loss_sales_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return kpis.loss_sales_by_category(s.fact, s.products)


def kpi_returns_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return kpis.returns_by_category(s.fact, s.products)


def kpi_customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return baskets.customer_retention(s.sales, s.customers)


def kpi_basket_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.basket_by_channel(Sources(spark, source_dir).sales)


def product_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.product_affinity(Sources(spark, source_dir).sales)


def predict_monthly_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return baskets.predict_monthly_buyers(s.sales, s.customers)


# -- data quality ----------------------------------------------------------------------


def sales_drop_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.sales_drop_counts(Sources(spark, source_dir).raw("ventas"))


def validate_casts(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return quality.validate_casts(s.raw("productos"), s.raw("ventas"))


def sales_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.sales_duplicate_keys(Sources(spark, source_dir).raw("ventas"))


def customers_bad_signup(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.customers_bad_signup(Sources(spark, source_dir).raw("clientes"))


def load_file_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.load_file_summary(Sources(spark, source_dir).raw("ventas"))


def late_sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.late_sales_by_month(Sources(spark, source_dir).raw("ventas"))


def quarantine_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined raw sales lines, stored in the staging layer and read back."""
    s = Sources(spark, source_dir)
    lines = quality.with_places(s.raw("ventas"))
    aside = quality.set_aside_sales(lines, quality.superseded_sales(lines))
    return s.new_store().write_table(aside, pipeline.QUARANTINE)


def profile_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """What every text column of the three raw sources holds."""
    parts = [profiles.profile_columns(table, name) for name, table in Sources(spark, source_dir).raw_tables.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def conform_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return profiles.conform_labels(s.new_store(), {"ventas": s.sales, "clientes": s.customers, "productos": s.products})


def sales_restatement_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.sales_restatement_by_month(Sources(spark, source_dir).raw("ventas"))


def preview_staged_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Twenty staged sales, to check cleaning by eye."""
    return staging.preview_staged_sales(Sources(spark, source_dir).raw("ventas"), 20)


def orphan_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    # The fact is read more than once, so its sales are cleaned first, and only their keys kept.
    keys = written_once(s.fact.select("order_id", "customer_id", "product_id", "fecha"), "fact-keys")
    return audits.orphan_sales(keys, s.customers, s.products, star.dim_date(s.spark))


# -- reports ---------------------------------------------------------------------------


def report_before_after(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.before_after(Sources(spark, source_dir).raw("ventas"))


def report_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_trend(kpis.monthly_sales(Sources(spark, source_dir).fact))


def report_channel_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.channel_mix(kpis.channel_sales(Sources(spark, source_dir).fact))


def report_category_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return reports.margin_ranking(kpis.category_margin(s.fact, s.products))


def report_top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return reports.customer_ranking(kpis.top_customers(s.fact, s.customers))


def report_top_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return reports.top_categories(kpis.category_margin(s.fact, s.products))


# -- warehouse cost -------------------------------------------------------------------


def query_cost_by_user_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return cost.cost_by_user_month(Sources(spark, source_dir).table("registro_consultas"))


def scan_cost_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return cost.scan_cost_report(Sources(spark, source_dir).table("registro_consultas"))


# -- estimates and models ----------------------------------------------------------------


def approx_active_customers_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_active_customers_monthly(Sources(spark, source_dir).fact)


def approx_ticket_quantiles_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_ticket_quantiles_by_channel(Sources(spark, source_dir).fact)


def customer_rfm_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return analytics.customer_rfm_clusters(s.fact, s.customers)


def monthly_sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.monthly_sales_forecast(Sources(spark, source_dir).fact)


# -- stored tables ------------------------------------------------------------------------


def load_raw_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return pipeline.load_raw_sources(s.new_store(), s.raw_tables)


def publish_staging_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three cleaned sources as named views over freshly landed raw tables."""
    s = Sources(spark, source_dir)
    store = s.new_store()
    pipeline.load_raw_sources(store, s.raw_tables)
    return pipeline.publish_staging_views(store)


def land_sales_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return incremental.land_sales_by_day(s.new_store(), s.raw("ventas"))


def build_sales_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return star.build_sales_wide(s.new_store(), s.sales, s.customers, s.products)


def build_sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales at every level of period, category, channel, segment and city, over the wide sales table."""
    s = Sources(spark, source_dir)
    store = s.new_store()
    return cube.build_sales_cube(store, star.build_sales_wide(store, s.sales, s.customers, s.products))


def explain_sales_change(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return cube.sales_change(s.sales, s.products)


def build_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return star.build_dim_customer(s.new_store(), s.customers)


def build_dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return star.build_dim_product(s.new_store(), s.products)


def build_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return star.build_dim_date(s.new_store())


def build_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return star.build_fact_sales(s.new_store(), s.sales)


def flat_fact_copy(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    store = s.new_store()
    fact = star.build_fact_sales(store, s.sales)
    return star.flat_fact_copy(store, fact)


def _fact_and_flat(s: Sources) -> tuple[DataFrame, DataFrame]:
    store = s.new_store()
    fact = star.build_fact_sales(store, s.sales)
    flat = star.flat_fact_copy(store, fact)
    return fact, flat


class LayoutsDisagree(AssertionError):
    """Raised when the partitioned fact and its flat copy give different results."""


def channel_sales_in_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net sales per channel in the range, from the partitioned fact, checked against the flat copy."""
    fact, flat = _fact_and_flat(Sources(spark, source_dir))
    on_fact = kpis.channel_sales_in_range(fact, RANGE_START, RANGE_END)
    on_flat = kpis.channel_sales_in_range(flat, RANGE_START, RANGE_END)
    if not (on_fact.exceptAll(on_flat).isEmpty() and on_flat.exceptAll(on_fact).isEmpty()):
        raise LayoutsDisagree("partitioned and flat layouts give different channel sales")
    return on_fact


def audit_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return audits.layout_profile(star.build_fact_sales(s.new_store(), s.sales))


def scan_footprint(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, files and bytes a one-quarter read must open on the partitioned fact and on the flat copy."""
    fact, flat = _fact_and_flat(Sources(spark, source_dir))
    in_range = F.col("fecha").between(F.lit(RANGE_START).cast("date"), F.lit(RANGE_END).cast("date"))
    return audits.scan_footprint(fact, "fact_ventas", in_range).unionByName(
        audits.scan_footprint(flat, "fact_ventas_flat")
    )


def rebuild_star(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return pipeline.rebuild_star(s.new_store(), s.raw_tables)


def publish_kpi_views(spark: SparkSession, source_dir: str) -> DataFrame:
    return pipeline.publish_kpi_views(Sources(spark, source_dir).built_store())


def export_kpis_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    store = s.built_store()
    return pipeline.export_kpis_csv(store, f"{store.root}/exports")


def audit_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    store = Sources(spark, source_dir).built_store()
    tables = pipeline.stored_star(store)
    return audits.audit_constraints(tables, {name: store.declared("analytics", name) for name in tables})


# -- generation, extension points and incremental loads -----------------------------------


# Generated sources have as many rows as the landed ones, but at least so many.
LEAST_ROWS = {"productos": 200, "clientes": 5_000, "ventas": 300_000}


def generated_size(s: Sources, name: str) -> int:
    return max(s.raw(name).count(), LEAST_ROWS[name])


def generate_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """A synthetic catalogue as large as the landed one, of 200 products at least."""
    s = Sources(spark, source_dir)
    return generate.gen_products(s.spark, n=generated_size(s, "productos"))


def generate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """A synthetic customer master as large as the landed one, of 5,000 customers at least."""
    s = Sources(spark, source_dir)
    return generate.gen_customers(s.spark, n=generated_size(s, "clientes"))


def generate_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """As many synthetic sales as landed lines, 300,000 at least, over synthetic products and customers."""
    s = Sources(spark, source_dir)
    products, customers = generate_products(spark, source_dir), generate_customers(spark, source_dir)
    return generate.gen_sales(products, customers, n=generated_size(s, "ventas"))


def synthetic_star_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Generate sources of such sizes, write them as CSV, rebuild the star from the files and check it."""
    s = Sources(spark, source_dir)
    return synthetic.build_from_generated(s.new_store(), *(generated_size(s, name) for name in pipeline.RAW_NAMES))


def stage_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shared recipe over every source, each under its own definition: source, key and staged row as JSON."""
    s = Sources(spark, source_dir)
    parts = []
    for name, spec in (("productos", PRODUCTS), ("clientes", CUSTOMERS), ("ventas", SALES_WITH_LINEAGE)):
        staged = recipe.stage(s.raw(name), spec)
        row = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
        parts.append(staged.select(F.lit(name).alias("fuente"), F.col(spec.key).alias("clave"), row.alias("fila")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def kpi_custom(spark: SparkSession, source_dir: str) -> DataFrame:
    """A KPI defined on the spot over the stored star: orders, net sales, ticket and buyers per category and segment."""
    star_ = pipeline.stored_star(Sources(spark, source_dir).built_store())
    definition = custom.KpiDefinition(
        by=("categoria", "segmento"),
        measures=("num_ordenes", "ventas_netas", "ticket_promedio", "clientes_activos"),
        order_by=("-ventas_netas", "categoria", "segmento"),
    )
    dimensions = {"producto": star_["dim_producto"], "cliente": star_["dim_cliente"]}
    return custom.custom_kpi(star_["fact_ventas"], dimensions, definition)


def add_events_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Web events landed raw, and the rows of their staging view."""
    s = Sources(spark, source_dir)
    return events.add_events_source(s.new_store(), s.table("events"))


def _loaded_store(s: Sources, runs: int) -> Lakehouse:
    """A store whose fact was loaded file by file in about ``runs`` runs."""
    store, raw = s.new_store(), s.raw("ventas")
    incremental.land_new_sales(store, raw)
    files = incremental.pending_files(store).count()
    incremental.load_all(store, raw, files_per_run=max(1, -(-files // runs)))
    return store


def incremental_sales_load(spark: SparkSession, source_dir: str, runs: int = 4) -> DataFrame:
    """Load the fact file by file in about ``runs`` runs and return it after the last file."""
    return incremental.stored_fact(_loaded_store(Sources(spark, source_dir), runs))


def withdraw_sales_files(
    spark: SparkSession, source_dir: str, first_day: str = "2025-06-01", last_day: str = "2025-06-30"
) -> DataFrame:
    """The fact after the files with lines loaded in a span of days were taken back out."""
    store = _loaded_store(Sources(spark, source_dir), runs=1)
    log = store.read(incremental.LANDED_FILES.layer, incremental.LANDED_FILES.name)
    return incremental.withdraw_files(store, log.where(F.col("dia_carga").between(first_day, last_day)))
