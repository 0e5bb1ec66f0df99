"""Runnable jobs: each takes a SparkSession and the folder holding the six
source tables (``customers``, ``products``, ``shop_orders``, ``order_items``,
``discounts``, ``refunds`` as Parquet) and returns a DataFrame.

Jobs over the flat fact build it from the sources in the same plan, so one
call is one complete, reproducible computation.  Jobs that publish (staging,
the stored fact, the mart, a month refresh) write under
:func:`marginscope.session.output_root`.
"""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marginscope.operators import allocation, cleaning, facts, mart, quality
from marginscope.operators.cleaning import Cleaned, clean_all
from marginscope.operators.ranking import stable
from marginscope.plans import analysis, cube, customers, drilldown, margins, outlook, publish, refresh, reports
from marginscope.session import output_root, published_root, scratch_folder
from marginscope.sources.io import SOURCE_FILES, load_source, load_sources, preview
from marginscope.sources.published import Part, Published
from marginscope.streaming import daily_leakage


def _src(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return load_source(spark, table, os.path.join(source_dir, f"{SOURCE_FILES[table]}.parquet"))


def cleaned_tables(spark: SparkSession, source_dir: str) -> Cleaned:
    """The six cleaned tables of a source folder."""
    return clean_all(load_sources(spark, source_dir))


def fact_of(spark: SparkSession, source_dir: str, fan_out: bool = True) -> DataFrame:
    """The flat fact of a source folder."""
    return facts.flat_fact(cleaned_tables(spark, source_dir), fan_out=fan_out)


# Cleaning -----------------------------------------------------------------

def clean_orders(spark, source_dir):
    return cleaning.clean_orders(_src(spark, source_dir, "orders"))


def quarantined_orders(spark, source_dir):
    return cleaning.quarantined_orders(_src(spark, source_dir, "orders"))


def repair_item_totals(spark, source_dir):
    return cleaning.repair_item_totals(_src(spark, source_dir, "order_items"))


def clean_products(spark, source_dir):
    return cleaning.clean_products(_src(spark, source_dir, "products"))


def clean_customers(spark, source_dir):
    return cleaning.clean_customers(_src(spark, source_dir, "customers"))


def clean_discounts(spark, source_dir):
    return cleaning.clean_discounts(_src(spark, source_dir, "discounts"))


def clean_refunds(spark, source_dir):
    return cleaning.clean_refunds(_src(spark, source_dir, "refunds"))


def orders_without_lines(spark, source_dir):
    c = cleaned_tables(spark, source_dir)
    return quality.orders_without_lines(c.orders, c.order_items)


# Checks and audits --------------------------------------------------------

def check_order_revenue(spark, source_dir):
    return quality.check_order_revenue(_src(spark, source_dir, "orders"))


def check_item_totals(spark, source_dir):
    return quality.check_item_totals(_src(spark, source_dir, "order_items"))


def check_orphan_items(spark, source_dir):
    return quality.check_orphan_items(
        _src(spark, source_dir, "order_items"), _src(spark, source_dir, "orders")
    )


def check_item_ranges(spark, source_dir):
    return quality.check_item_ranges(_src(spark, source_dir, "order_items"))


def check_duplicates(spark, source_dir):
    return quality.check_duplicates(_src(spark, source_dir, "orders"), ["order_id"])


def unsupported_refunds(spark, source_dir):
    return quality.unsupported_refunds(*(_src(spark, source_dir, t) for t in ("refunds", "orders", "order_items")))


def preview_refunds(spark, source_dir):
    return preview(_src(spark, source_dir, "refunds"), 20)


def audit_sources(spark, source_dir):
    return quality.audit_sources(load_sources(spark, source_dir), {"orders": SOURCE_FILES["orders"]})


def audit_cleaned_links(spark, source_dir):
    return quality.audit_cleaned_links(cleaned_tables(spark, source_dir).as_dict())


def audit_mart(spark, source_dir):
    tables = publish.mart_tables(cleaned_tables(spark, source_dir))
    # the rules read the item fact several times, but only its keys
    keys = ["order_item_id", "order_id", "product_id", "customer_id", "date_id"]
    return quality.audit_mart(tables | {"fact_order_items": stable(tables["fact_order_items"].select(keys))})


def reconcile_order_facts(spark, source_dir):
    c = cleaned_tables(spark, source_dir)
    return quality.reconcile_order_facts(c.orders, c.order_items)


# Allocation, facts and the mart ------------------------------------------

def order_totals(spark, source_dir):
    return allocation.order_totals(cleaning.repair_item_totals(_src(spark, source_dir, "order_items")))


def refund_totals(spark, source_dir):
    return allocation.refund_totals(_src(spark, source_dir, "refunds"))


def product_refunds(spark, source_dir):
    return allocation.product_refunds(cleaning.clean_refunds(_src(spark, source_dir, "refunds")))


def allocate_costs(spark, source_dir):
    c = cleaned_tables(spark, source_dir)
    return allocation.allocate_costs(c.orders, c.order_items, c.refunds)


def flat_fact_without_fanout(spark, source_dir):
    return fact_of(spark, source_dir, fan_out=False)


def dim_customers(spark, source_dir):
    return mart.dim_customers(cleaned_tables(spark, source_dir).customers)


def dim_products(spark, source_dir):
    return mart.dim_products(cleaned_tables(spark, source_dir).products)


def dim_dates(spark, source_dir):
    return mart.dim_dates(cleaned_tables(spark, source_dir).orders)


def fact_orders(spark, source_dir):
    c = cleaned_tables(spark, source_dir)
    return mart.fact_orders(c.orders, c.refunds)


def fact_order_items(spark, source_dir):
    return mart.fact_order_items(cleaned_tables(spark, source_dir))


# Pipelines that publish ---------------------------------------------------

# With ``root``, they write to that folder.  Without it, each run writes to a new folder,
# which readers find under a fixed name once it is complete (see ``sources.published``).

def _published(spark, source_dir):
    return Published(spark, published_root(spark, source_dir))


def load_valid_sources(spark, source_dir):
    """Publish only source rows that keep the declared constraints; list the others."""
    return publish.load_valid_sources(load_sources(spark, source_dir), _published(spark, source_dir))


def stage_sources(spark, source_dir, root=None, strict=False):
    """Stage the sources; the layers are published as table ``layers``."""
    published = None if root else _published(spark, source_dir)
    root = root or published.new_folder("layers")
    staged = publish.stage_sources(spark, source_dir, root, strict=strict)
    if published:
        published.publish("layers", {"": Part(root)})
        published.remove_superseded("layers")
    return staged


def build_flat_fact(spark, source_dir, root=None):
    """Stage the sources and store the fact, whole; it is published as table ``fact``."""
    if root:
        publish.stage_sources(spark, source_dir, root)
        return publish.build_flat_fact(spark, root)
    stage_sources(spark, source_dir)
    published = _published(spark, source_dir)
    refresh.refresh_fact(publish.read_cleaned(spark, published.parts("layers")[""].folder), published, rebuild=True)
    return refresh.read_fact(published)


def publish_star_schema(spark, source_dir, root=None, strict=False):
    root = root or output_root(spark)
    publish.stage_sources(spark, source_dir, root)
    return publish.publish_star_schema(spark, root, strict=strict)


def refresh_fact_month(spark, source_dir, month="2024-11-01", root=None):
    """Rebuild one month of the published fact, or of the one stored under ``root``, and
    return its rows.  If no fact is published yet, the whole fact is."""
    if root:
        return publish.refresh_fact_month(spark, source_dir, root, month)
    published, months = _published(spark, source_dir), [date.fromisoformat(month)]
    known = published.parts(refresh.FACT) is not None
    refresh.refresh_fact(cleaned_tables(spark, source_dir), published, months if known else None, rebuild=True)
    return refresh.read_fact(published, months)


def publish_reports(spark, source_dir, root=None):
    """Stage the sources, store the flat fact and publish every report table."""
    root = root or output_root(spark)
    publish.stage_sources(spark, source_dir, root)
    publish.build_flat_fact(spark, root)
    return publish.publish_reports(spark, root)


def stream_daily_order_leakage(spark, source_dir, files_per_batch=None):
    """Run the order-header stream over the source's header files to the end and
    return the per-day result.  Without ``files_per_batch``, batches go by size."""
    work = scratch_folder(spark, "daily-order-leakage")
    daily_leakage.start_daily_order_leakage(
        spark,
        os.path.join(source_dir, f"{SOURCE_FILES['orders']}.parquet"),
        os.path.join(work, "checkpoint"),
        os.path.join(work, "states"),
        files_per_batch,
    )
    return daily_leakage.daily_order_leakage(spark, os.path.join(work, "states"))


# Business questions --------------------------------------------------------

def leakage_total(spark, source_dir):
    return analysis.leakage_total(fact_of(spark, source_dir))


def leakage_by_type(spark, source_dir):
    return analysis.leakage_by_type(fact_of(spark, source_dir))


def leakage_by_quarter(spark, source_dir):
    return analysis.leakage_by_quarter(fact_of(spark, source_dir))


def leakage_by_year_quarter(spark, source_dir):
    return analysis.leakage_by_quarter(fact_of(spark, source_dir), by_year=True)


def subcategory_refund_share(spark, source_dir):
    return reports.refund_value_share(fact_of(spark, source_dir), by="subcategory", subcategory=None)


def leakage_by_channel(spark, source_dir):
    return analysis.leakage_by_channel(fact_of(spark, source_dir))


def profit_by_region(spark, source_dir):
    return analysis.profit_by_region(fact_of(spark, source_dir))


def leakage_by_segment(spark, source_dir):
    return analysis.leakage_by_segment(fact_of(spark, source_dir))


def refunds_by_category(spark, source_dir):
    return analysis.refunds_by_category(fact_of(spark, source_dir))


def campaign_margin(spark, source_dir):
    return analysis.campaign_margin(fact_of(spark, source_dir))


def discount_buckets(spark, source_dir):
    return analysis.discount_buckets(fact_of(spark, source_dir))


def segment_profitability(spark, source_dir):
    return analysis.segment_profitability(fact_of(spark, source_dir))


def loss_making_products(spark, source_dir):
    return analysis.loss_making_products(fact_of(spark, source_dir))


def leakage_by_tenure(spark, source_dir):
    return analysis.leakage_by_tenure(fact_of(spark, source_dir))


def leakage_pareto(spark, source_dir):
    return analysis.leakage_pareto(fact_of(spark, source_dir))


def leakage_cube(spark, source_dir):
    return cube.leakage_cube(fact_of(spark, source_dir))


def margin_bridge(spark, source_dir):
    return margins.margin_bridge(fact_of(spark, source_dir, fan_out=False))


def customer_profitability(spark, source_dir):
    c = cleaned_tables(spark, source_dir)
    return margins.customer_profitability(facts.flat_fact(c, fan_out=False), c.customers)


def cohort_retention(spark, source_dir):
    return customers.cohort_retention(fact_of(spark, source_dir, fan_out=False))


def discount_lift(spark, source_dir):
    return customers.discount_lift(fact_of(spark, source_dir, fan_out=False))


def refund_forecast(spark, source_dir):
    c = cleaned_tables(spark, source_dir)
    return outlook.refund_forecast(c.orders, c.refunds)


def refund_risk(spark, source_dir):
    c = cleaned_tables(spark, source_dir)
    return outlook.refund_risk(facts.flat_fact(c, fan_out=False), c.refunds)


def refund_root_causes(spark, source_dir):
    return drilldown.refund_root_causes(fact_of(spark, source_dir))


# Drill-downs: ``slice`` names the category, subcategory or channel to look into,
# where it is not the default one ----------------------------------------------

def refunds_by_subcategory(spark, source_dir, **slice):
    return drilldown.refunds_by_subcategory(fact_of(spark, source_dir), **slice)


def refunds_by_product(spark, source_dir, **slice):
    return drilldown.refunds_by_product(fact_of(spark, source_dir), **slice)


def refunds_by_region_segment(spark, source_dir, **slice):
    return drilldown.refunds_by_region_segment(fact_of(spark, source_dir), **slice)


def subcategory_refund_reasons(spark, source_dir, **slice):
    return drilldown.subcategory_refund_reasons(fact_of(spark, source_dir), **slice)


def channel_leakage_by_type(spark, source_dir, **slice):
    return drilldown.channel_leakage_by_type(fact_of(spark, source_dir), **slice)


def channel_segments(spark, source_dir, **slice):
    return drilldown.channel_segments(fact_of(spark, source_dir), **slice)


def channel_categories(spark, source_dir, **slice):
    return drilldown.channel_categories(fact_of(spark, source_dir), **slice)


def discounts_vs_refunds(spark, source_dir, **slice):
    return drilldown.discounts_vs_refunds(fact_of(spark, source_dir), **slice)


def channel_refund_reasons(spark, source_dir, **slice):
    return drilldown.channel_refund_reasons(fact_of(spark, source_dir), **slice)


# Reports ----------------------------------------------------------------------

def revenue_waterfall(spark, source_dir):
    return reports.revenue_waterfall(fact_of(spark, source_dir))


def profit_by_discount_bucket(spark, source_dir):
    return reports.profit_by_discount_bucket(fact_of(spark, source_dir))


def refund_value_share(spark, source_dir, **slice):
    return reports.refund_value_share(fact_of(spark, source_dir), **slice)


def pareto_summary(spark, source_dir):
    return reports.pareto_summary(fact_of(spark, source_dir))


def recovery_estimates(spark, source_dir):
    return reports.recovery_estimates(fact_of(spark, source_dir))


def leakage_by_cohort(spark, source_dir):
    return reports.leakage_by_cohort(fact_of(spark, source_dir))


def leakage_dense_rank(spark, source_dir):
    return reports.leakage_dense_rank(fact_of(spark, source_dir))


def leakage_rate_by_dimension(spark, source_dir):
    return reports.leakage_rate_by_dimension(fact_of(spark, source_dir))


def refund_matrix(spark, source_dir):
    return reports.refund_matrix(fact_of(spark, source_dir))


def refund_reason_matrix(spark, source_dir):
    return reports.refund_reason_matrix(fact_of(spark, source_dir))
