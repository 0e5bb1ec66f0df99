"""Publishing: stage the sources, build and store the flat fact,
publish the star schema, and refresh one month of the stored fact.

Layers live under one root folder: ``raw`` (the sources as received),
``staging`` (a working copy), ``checks`` (rows the checks report),
``quarantine`` (conflicting order versions), ``cleaned`` (published cleaned
tables), ``fact`` (the flat fact by order month) and the mart namespace.  Every
write replaces its table whole, so a rerun after a failure leaves complete
tables only.  Later steps read the stored tables back, which cuts the lineage
and lets Parquet filters and column pruning reach the files.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginscope.operators.cleaning import (
    Cleaned,
    clean_all,
    quarantined_orders,
    with_order_id_in,
)
from marginscope.operators.facts import flat_fact
from marginscope.operators.mart import (
    dim_customers,
    dim_dates,
    dim_products,
    fact_order_items,
    fact_orders,
)
from marginscope.operators.quality import (
    audit_cleaned_links,
    audit_mart,
    audit_sources,
    check_duplicates,
    check_item_ranges,
    check_item_totals,
    check_order_revenue,
    require_clean,
    unknown_order_ids,
)
from marginscope.operators.ranking import stable
from marginscope.operators.validity import judge_sources
from marginscope.plans.analysis import pareto_orders
from marginscope.plans.cube import label_sums
from marginscope.sources.published import Part, Published
from marginscope.sources.io import (
    FACT_ORDER,
    SOURCE_FILES,
    load_sources,
    publish_mart,
    read_layer,
    write_fact,
    write_layer,
)

MART_NAMESPACE = "margin_mart"
CLEANED_TABLES = ["customers", "products", "orders", "order_items", "discounts", "refunds"]


def _row_counts(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table with its row count, each counted by its own job."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        counts = list(pool.map(lambda df: int(df.count()), tables.values()))
    rows = list(zip(tables, counts))
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def stage_sources(
    spark: SparkSession,
    source_dir: str,
    root: str,
    strict: bool = False,
    files: Mapping[str, str] = SOURCE_FILES,
) -> DataFrame:
    """Load the six sources with their declared schemas, keep raw and staged
    copies, write the check reports and quarantined orders, clean, and publish
    the cleaned tables under ``root/cleaned``.

    With ``strict`` the raw audit must be clean or nothing is published.
    Returns one row per cleaned table with its row count.

    Repeated order ids and those that only lines have are usually few.  They are stored
    first, so that their size is known, and orders and lines need not move to be
    compared with them.
    """
    sources = load_sources(spark, source_dir, files)
    raw = read_layer(spark, write_layer(sources, root, "raw"))
    staged = read_layer(spark, write_layer(raw, root, "staging"))
    source_audit = audit_sources(staged, {"orders": files["orders"]})
    if strict:
        require_clean(source_audit)
    orders, items = staged["orders"], staged["order_items"]
    ids = read_layer(
        spark,
        write_layer(
            {"repeated_orders": check_duplicates(orders), "unknown_orders": unknown_order_ids(items, orders)}, root, "checks"
        ),
    )
    write_layer(
        {
            "source_audit": source_audit,
            "unbalanced_orders": check_order_revenue(orders),
            "mistotalled_items": check_item_totals(items),
            "orphan_items": with_order_id_in(items, ids["unknown_orders"]),
            "out_of_range_items": check_item_ranges(items),
        },
        root,
        "checks",
    )
    repeated = ids["repeated_orders"]
    write_layer({"orders": quarantined_orders(with_order_id_in(orders, repeated))}, root, "quarantine")
    cleaned = clean_all(staged, repeated).as_dict()
    paths = write_layer(cleaned, root, "cleaned")
    published = read_layer(spark, paths)
    write_layer({"cleaned_audit": audit_sources(published)}, root, "checks")
    return _row_counts(spark, published)


def load_valid_sources(sources: Mapping[str, DataFrame], published: Published, names: Mapping[str, str] = SOURCE_FILES) -> DataFrame:
    """Publish the rows of the six sources that keep every declared constraint and whose
    parents do, as table ``valid_sources`` with a part for each source, and write the other
    rows unchanged beside them, as ``rejected_sources``.

    Returns one row per rejected key and rule it breaks: ``table_name`` (see ``names``),
    ``row_id`` and ``rule``.  Each table is judged once and stored, as its children need it.
    """
    judged = judge_sources(sources, lambda table, name: stable(table))
    for name, side in (("rejected_sources", "rejected"), ("valid_sources", "accepted")):
        paths = write_layer({t: getattr(j, side) for t, j in judged.items()}, published.new_folder(name), "tables")
        published.publish(name, {t: Part(path) for t, path in paths.items()})
        published.remove_superseded(name)
    broken = [j.broken.select(F.lit(names[t]).alias("table_name"), "row_id", "rule") for t, j in judged.items()]
    return reduce(DataFrame.unionByName, broken)


def read_cleaned(spark: SparkSession, root: str) -> Cleaned:
    """The cleaned tables published by :func:`stage_sources`."""
    return Cleaned(**{t: spark.read.parquet(os.path.join(root, "cleaned", t)) for t in CLEANED_TABLES})


def build_flat_fact(spark: SparkSession, root: str, fan_out: bool = True) -> DataFrame:
    """Build the flat fact from the cleaned layer and store it under
    ``root/fact``, one folder per order month, sorted inside each month by
    category, segment, region and channel.  Returns the stored fact."""
    fact = flat_fact(read_cleaned(spark, root), fan_out=fan_out, by_month=True)
    path = write_fact(fact, os.path.join(root, "fact"))
    return spark.read.parquet(path).drop("order_month")


def refresh_fact_month(spark: SparkSession, source_dir: str, root: str, month: str = "2024-11-01") -> DataFrame:
    """Build one order month of the flat fact from the current sources and replace
    that month's folder of the stored fact; other months are not touched.

    Allocations depend only on an order's own lines and refunds, so only those of the
    month's orders are read into the joins.  A month without orders gets an empty
    folder.  Returns the month's rows as stored.
    """
    start = F.to_date(F.lit(month))
    in_month = (F.col("order_date") >= start) & (F.col("order_date") < F.add_months(start, 1))
    s = load_sources(spark, source_dir)
    ids = s["orders"].filter(in_month).select("order_id").distinct()
    items = s["order_items"].join(ids, "order_id", "left_semi")
    scoped = s | {
        "orders": s["orders"].join(ids, "order_id", "left_semi"),  # every version of each order
        "order_items": items,
        "refunds": s["refunds"].join(ids, "order_id", "left_semi"),
        "discounts": s["discounts"].join(items.select("order_item_id"), "order_item_id", "left_semi"),
    }
    fact = flat_fact(clean_all(scoped)).filter(in_month)
    folder = os.path.join(root, "fact", f"order_month={month}")
    fact.sortWithinPartitions(*FACT_ORDER).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def mart_tables(cleaned: Cleaned) -> dict[str, DataFrame]:
    """The five mart tables from the cleaned tables (refund reasons as recorded)."""
    return {
        "dim_customers": dim_customers(cleaned.customers),
        "dim_products": dim_products(cleaned.products),
        "dim_dates": dim_dates(cleaned.orders),
        "fact_orders": fact_orders(cleaned.orders, cleaned.refunds),
        "fact_order_items": fact_order_items(cleaned),
    }


def publish_star_schema(
    spark: SparkSession,
    root: str,
    namespace: str = MART_NAMESPACE,
    strict: bool = False,
) -> DataFrame:
    """Write the five mart tables under ``root/<namespace>``, audit their keys and links
    (written to ``root/checks/mart_audit``), and only then drop and recreate the tables
    in ``namespace`` over the new files.

    Stacked discounts repeat item keys in ``fact_order_items``; the audit reports
    them, and with ``strict`` any non-zero count raises and leaves the published
    tables as they were.  Returns one row per mart table with its row count.
    """
    cleaned = read_cleaned(spark, root)
    if strict:
        require_clean(audit_cleaned_links(cleaned.as_dict()))
    paths = write_layer(mart_tables(cleaned), root, namespace)
    stored = read_layer(spark, paths)
    audit = audit_mart(stored)
    write_layer({"mart_audit": audit}, root, "checks")
    if strict:
        require_clean(spark.read.parquet(os.path.join(root, "checks", "mart_audit")))
    publish_mart(spark, paths, namespace)
    return _row_counts(spark, stored)


def report_builders() -> dict:
    """Report name -> function of the flat fact, for :func:`publish_reports`."""
    from marginscope.plans import analysis, drilldown, reports

    return {
        "leakage_total": analysis.leakage_total,
        "leakage_by_type": analysis.leakage_by_type,
        "leakage_by_quarter": analysis.leakage_by_quarter,
        "leakage_by_channel": analysis.leakage_by_channel,
        "profit_by_region": analysis.profit_by_region,
        "leakage_by_segment": analysis.leakage_by_segment,
        "refunds_by_category": analysis.refunds_by_category,
        "campaign_margin": analysis.campaign_margin,
        "discount_buckets": analysis.discount_buckets,
        "segment_profitability": analysis.segment_profitability,
        "loss_making_products": analysis.loss_making_products,
        "leakage_by_tenure": analysis.leakage_by_tenure,
        "leakage_pareto": analysis.leakage_pareto,
        "refunds_by_subcategory": drilldown.refunds_by_subcategory,
        "refunds_by_product": drilldown.refunds_by_product,
        "refunds_by_region_segment": drilldown.refunds_by_region_segment,
        "subcategory_refund_reasons": drilldown.subcategory_refund_reasons,
        "channel_leakage_by_type": drilldown.channel_leakage_by_type,
        "channel_segments": drilldown.channel_segments,
        "channel_categories": drilldown.channel_categories,
        "discounts_vs_refunds": drilldown.discounts_vs_refunds,
        "channel_refund_reasons": drilldown.channel_refund_reasons,
        "revenue_waterfall": reports.revenue_waterfall,
        "profit_by_discount_bucket": reports.profit_by_discount_bucket,
        "refund_value_share": reports.refund_value_share,
        "pareto_summary": reports.pareto_summary,
        "recovery_estimates": reports.recovery_estimates,
        "leakage_by_cohort": reports.leakage_by_cohort,
        "leakage_dense_rank": reports.leakage_dense_rank,
        "leakage_rate_by_dimension": reports.leakage_rate_by_dimension,
        "leakage_by_year_quarter": partial(analysis.leakage_by_quarter, by_year=True),
        "subcategory_refund_share": partial(
            reports.refund_value_share, by="subcategory", subcategory=None
        ),
        "refund_matrix": reports.refund_matrix,
        "refund_reason_matrix": reports.refund_reason_matrix,
        "refund_root_causes": drilldown.refund_root_causes,
    }


PARETO_REPORTS = ("leakage_pareto", "pareto_summary", "recovery_estimates")

# Reports that only sum measures by label, month, quarter or year.
SUMMED_REPORTS = (
    "leakage_total", "leakage_by_type", "leakage_by_quarter", "leakage_by_year_quarter", "leakage_by_channel",
    "profit_by_region", "segment_profitability", "channel_leakage_by_type", "channel_categories", "discounts_vs_refunds",
    "revenue_waterfall", "leakage_dense_rank", "leakage_rate_by_dimension", "refund_matrix",
)


def publish_reports(spark: SparkSession, root: str) -> DataFrame:
    """Compute every report from the stored flat fact and write each under
    ``root/reports/<name>``, replacing it.  The fact is summed up once for all
    reports that only need sums by label; each other report reads it once, with only
    the columns it needs, and month partitions and sorted row groups let label filters
    skip data.  Returns one row per report with its row count."""
    fact = spark.read.parquet(os.path.join(root, "fact")).drop("order_month")
    pareto = pareto_orders(fact)  # three reports share it
    sums = stable(label_sums(fact))
    built = {
        name: fn(fact, pareto=pareto) if name in PARETO_REPORTS else fn(sums if name in SUMMED_REPORTS else fact)
        for name, fn in report_builders().items()
    }
    paths = write_layer(built, root, "reports")
    return _row_counts(spark, read_layer(spark, paths))
