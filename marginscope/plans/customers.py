"""Whether customers come back, and whether discounts bring more than they cost."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginscope.functions.expressions import pct
from marginscope.plans.analysis import discount_bucket


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Customers won in a month, by segment: how many order again in each later month, at what
    leakage rate, and the profit they brought up to then.

    ``fact`` has one row per line; lines without an order date are left out.  Every group has a
    row for each month up to the latest order month of all, also for months without orders.

    Lines are first summed up by customer and month, so an account with many orders is
    spread over all tasks.  The rows of missing months are made from the row before them.
    """
    month = F.trunc("order_date", "month").alias("_month")
    per_customer = fact.filter("order_date is not null").groupBy("customer_id", "segment", month).agg(
        *[F.sum(m).alias(m) for m in ("gross_revenue", "total_leakage", "net_profit")]
    )
    cohort = F.min("_month").over(Window.partitionBy("customer_id"))
    later = F.months_between("_month", "cohort_month").cast("int")
    groups = (
        per_customer.withColumn("cohort_month", cohort)
        .groupBy("cohort_month", "segment", later.alias("_later"))
        .agg(
            F.count("*").alias("_active"), F.sum("net_profit").alias("_profit"),
            pct(F.sum("total_leakage"), F.sum("gross_revenue")).alias("_rate"),
        )
    )
    group = Window.partitionBy("cohort_month", "segment").orderBy("_later")
    # a row for each cohort, segment and month: few enough for a window over all of them
    latest = F.max(F.add_months("cohort_month", F.col("_later"))).over(Window.partitionBy())
    until = F.coalesce(F.lead("_later").over(group) - 1, F.months_between("_latest", "cohort_month").cast("int"))
    ordered = F.col("months_later") == F.col("_later")
    active = F.when(ordered, F.col("_active")).otherwise(0)
    return (
        groups.withColumn("_latest", latest)
        .withColumns({
            "customers": F.first("_active").over(group),
            "cumulative_profit": F.coalesce(F.sum("_profit").over(group), F.lit(0.0)),
            "_until": until,
        })
        .withColumn("months_later", F.explode(F.sequence("_later", "_until")))
        .select(
            "cohort_month", "segment", "months_later", "customers", active.cast("bigint").alias("active_customers"),
            pct(active, F.col("customers")).alias("retention_pct"), F.when(ordered, F.col("_rate")).alias("leakage_rate"),
            "cumulative_profit",
        )
    )


def discount_lift(fact: DataFrame, edges: tuple[str, str] = ("0.1", "0.3")) -> DataFrame:
    """What discounted lines sold and earned, against undiscounted lines of the same product in
    the same month, by campaign and depth of the discount.

    ``fact`` has one row per line; lines with an unknown quantity, discount or gross profit are
    left out.  ``expected_quantity`` and ``expected_profit`` are what the matched lines would
    have brought at the mean of their undiscounted counterparts.  A discount earned its cost
    where ``gross_profit`` is at least ``expected_profit``.

    The fact is read and moved once.  A product's lines shrink to one row for each month,
    campaign and depth before they are compared, so a best-seller costs no more than others.
    """
    low, high = map(Decimal, edges)
    discounted = F.col("discount_amount") > 0
    cells = (
        fact.filter("quantity is not null and gross_profit is not null and discount_amount >= 0")
        .groupBy(
            "product_id", F.trunc("order_date", "month").alias("_month"),
            F.when(discounted, F.col("campaign_name")).alias("campaign_name"),
            F.when(discounted, discount_bucket(F.col("discount_amount"), F.col("gross_revenue"), low, high)).alias("discount_bucket"),
        )
        .agg(F.count("*").alias("_lines"), F.sum("quantity").alias("_quantity"), F.sum("gross_profit").alias("_profit"))
    )
    same = Window.partitionBy("product_id", "_month")
    plain = F.col("discount_bucket").isNull() & F.col("_month").isNotNull()
    baseline = {f"_plain{c}": F.sum(F.when(plain, F.col(c))).over(same) for c in ("_lines", "_quantity", "_profit")}
    matched = F.col("_plain_lines").isNotNull()
    expected = lambda c: F.sum(F.col("_lines") * F.col(f"_plain{c}") / F.col("_plain_lines"))
    return (
        cells.withColumns(baseline)
        .filter("discount_bucket is not null")
        .groupBy("campaign_name", "discount_bucket")
        .agg(
            F.sum("_lines").alias("lines"),
            F.coalesce(F.sum(F.when(matched, F.col("_lines"))), F.lit(0)).cast("bigint").alias("matched_lines"),
            F.sum(F.when(matched, F.col("_quantity"))).alias("quantity"), expected("_quantity").alias("expected_quantity"),
            F.sum(F.when(matched, F.col("_profit"))).alias("gross_profit"), expected("_profit").alias("expected_profit"),
        )
    )
