"""Laws that hold on real tables: allocations add up, measures reconcile,
cleaning is idempotent, and results do not depend on partitioning."""

import pytest
from pyspark.sql import functions as F

import frames
from marginscope import jobs
from marginscope.operators import cleaning
from marginscope.operators.facts import flat_fact
from marginscope.plans import analysis


@pytest.fixture(scope="module")
def cleaned(spark):
    return jobs.cleaned_tables(spark, frames.data_dir("sf0.01"))


def test_allocations_add_up_to_order_amounts(spark, cleaned):
    alloc = jobs.allocate_costs(spark, frames.data_dir("sf0.01"))
    lines = cleaned.order_items.groupBy("order_id").agg(
        F.sum("total_price").alias("t"), F.count_if(F.col("total_price").isNull()).alias("nulls"),
        F.count(F.lit(1)).alias("n"),
    )
    sums = alloc.groupBy("order_id").agg(F.sum("allocated_shipping_cost").alias("s"))
    joined = (
        sums.join(lines, "order_id").join(cleaned.orders, "order_id")
        .filter((F.col("t") > 0) & (F.col("nulls") == 0) & F.col("shipping_cost").isNotNull())
    )
    bad = joined.filter(F.abs(F.col("s") - F.col("shipping_cost")) > F.col("n") * 1e-8)
    assert joined.count() > 1000 and bad.count() == 0


def test_measures_reconcile(cleaned):
    fact = flat_fact(cleaned, fan_out=False)
    g, c = F.col("gross_revenue").cast("double"), F.col("total_cogs").cast("double")
    off = fact.filter(F.abs(g - c - F.col("total_leakage") - F.col("net_profit")) > 1e-6)
    split = fact.filter(
        F.abs(
            F.col("discount_amount").cast("double") + F.col("allocated_refund")
            + F.col("allocated_shipping_cost") + F.col("allocated_payment_fee")
            - F.col("total_leakage")
        ) > 1e-9
    )
    assert fact.filter(F.col("net_profit").isNotNull()).count() > 1000
    assert off.count() == 0 and split.count() == 0


def test_cleaning_is_idempotent(spark):
    src = frames.data_dir("odd")
    once = jobs.clean_orders(spark, src)
    twice = cleaning.clean_orders(once)
    cols = once.columns
    assert frames.diff_rows(frames.rows_of_spark(once, cols), frames.rows_of_spark(twice, cols)) is None
    items = jobs.repair_item_totals(spark, src)
    assert cleaning.repair_item_totals(items).exceptAll(items).count() == 0


def test_quarantine_and_kept_ids_partition_the_ids(spark):
    src = frames.data_dir("odd")
    raw = jobs._src(spark, src, "orders")
    kept = cleaning.collapse_orders(raw).select("order_id")
    quarantined = jobs.quarantined_orders(spark, src).select("order_id").distinct()
    ids = raw.select("order_id").distinct()
    assert kept.join(quarantined, "order_id").count() == 0
    assert kept.count() + quarantined.count() == ids.count()


def test_results_do_not_depend_on_partitioning(spark, cleaned):
    fact = flat_fact(cleaned)
    a = analysis.leakage_by_channel(fact).collect()
    b = analysis.leakage_by_channel(fact.repartition(3, "product_id")).collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]
