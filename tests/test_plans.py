"""Plans stay in the JVM and never pair rows blindly: no Python UDF, no
Cartesian product and no nested-loop join in any job over the flat fact."""

import os
import re

import pytest
from pyspark.sql import functions as F

import frames
from marginscope import jobs
from marginscope.operators.cleaning import clean_orders, with_order_id_in
from marginscope.operators.facts import flat_fact
from marginscope.operators.quality import check_duplicates, check_orphan_items, unknown_order_ids
from marginscope.sources.io import write_fact

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "PythonUDF"]

JOBS = [
    "leakage_total", "leakage_by_type", "leakage_by_quarter", "leakage_by_channel",
    "profit_by_region", "leakage_by_segment", "refunds_by_category", "campaign_margin",
    "discount_buckets", "segment_profitability", "loss_making_products", "leakage_by_tenure",
    "leakage_pareto", "refunds_by_subcategory", "refunds_by_product", "refunds_by_region_segment",
    "subcategory_refund_reasons", "channel_leakage_by_type", "channel_segments",
    "channel_categories", "discounts_vs_refunds", "channel_refund_reasons", "revenue_waterfall",
    "profit_by_discount_bucket", "refund_value_share", "pareto_summary", "recovery_estimates",
    "leakage_by_cohort", "leakage_dense_rank", "leakage_rate_by_dimension", "refund_reason_matrix",
    "fact_order_items", "flat_fact_without_fanout", "audit_sources", "audit_mart", "clean_orders", "quarantined_orders",
]


@pytest.mark.parametrize("name", JOBS)
def test_plan_is_jvm_only(spark, name):
    df = getattr(jobs, name)(spark, frames.data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{name} uses {op}"


def test_scans_read_only_needed_columns(spark):
    df = jobs.leakage_total(spark, frames.data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    customers_scan = [line for line in plan.splitlines() if "customers.parquet" in line]
    assert customers_scan and all("segment" not in line for line in customers_scan)


def test_recovery_estimates_build_the_fact_once(spark):
    # the Pareto orders are found first; what is left to do reads no source again
    df = jobs.recovery_estimates(spark, frames.data_dir("sf0.001"))
    assert "order_items.parquet" not in df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def line_joins(spark):
    """The plan of the item fact with every join shuffled, as text from the top down."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        yield jobs.fact_order_items(spark, frames.data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_lines_do_not_move_after_they_got_their_order(line_joins):
    # refunds of the product, order, customer, order total and refund total, then the last exchange
    assert line_joins.split("Exchange")[0].count("SortMergeJoin") == 5


def test_joins_start_with_more_parts_than_the_session_sets(spark, line_joins):
    parts = {int(n) for n in re.findall(r"Exchange hashpartitioning\(.*?, (\d+)\)", line_joins)}
    assert min(parts) > int(spark.conf.get("spark.sql.shuffle.partitions"))


@pytest.fixture()
def by_month(spark):
    """The fact gathered by month, and the columns of the rows that were gathered."""
    fact = flat_fact(jobs.cleaned_tables(spark, frames.data_dir("sf0.001")), by_month=True)
    return fact, spark.read.parquet(*fact.inputFiles()).columns


def test_amounts_are_worked_out_after_months_are_gathered(by_month):
    fact, gathered = by_month
    assert "item_weight" in fact.columns and "item_weight" not in gathered


def test_what_lines_of_an_order_share_comes_first_when_months_are_gathered(by_month):
    _, gathered = by_month
    assert max(map(gathered.index, ["order_id", "channel", "country", "order_total"])) < gathered.index("product_name")


def test_months_are_gathered_without_a_shuffle(by_month):
    fact, _ = by_month
    plan = fact._jdf.queryExecution()
    assert "Exchange" not in plan.executedPlan().toString() and "Rebalance" not in plan.optimizedPlan().toString()


def test_lines_of_an_order_are_stored_in_one_file(spark, workdir):
    fact = flat_fact(jobs.cleaned_tables(spark, frames.data_dir("sf0.01")), by_month=True)
    stored = spark.read.parquet(write_fact(fact, os.path.join(workdir, "fact")))
    places = stored.select("order_id", F.input_file_name().alias("file")).distinct()
    assert places.count() == stored.select("order_id").distinct().count()
    assert len(stored.inputFiles()) == stored.select("order_month").distinct().count()


def _stored(spark, rows, path):
    rows.write.parquet(path)
    return spark.read.parquet(path)


def test_only_repeated_orders_move_to_be_compared(spark, workdir):
    raw = jobs._src(spark, frames.data_dir("sf0.001"), "orders").limit(40)
    first, second = (r.asDict() for r in raw.limit(2).collect())
    nameless = first | {"order_id": None}
    more = [first, second | {"region": "elsewhere"}, nameless, nameless]  # made up for the test
    odd = [tuple(r.values()) for r in more]
    orders = _stored(spark, raw.union(spark.createDataFrame(odd, raw.schema)), f"{workdir}/orders")
    repeated = _stored(spark, check_duplicates(orders), f"{workdir}/repeated")
    assert repeated.count() == 3
    cleaned = clean_orders(orders, repeated)
    assert sorted(map(str, cleaned.collect())) == sorted(map(str, clean_orders(orders).collect()))
    plan = clean_orders(orders, repeated)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count("BroadcastHashJoin") == 2


def test_lines_without_an_order_are_found_by_their_order_ids(spark):
    items = spark.createDataFrame([(1, 7), (2, 8), (3, None), (4, 8)], "item long, order_id long")
    orders = spark.createDataFrame([(7,), (7,), (9,)], "order_id long")
    found = with_order_id_in(items, unknown_order_ids(items, orders))
    assert {r.item for r in found.collect()} == {r.item for r in check_orphan_items(items, orders).collect()} == {2, 3, 4}
