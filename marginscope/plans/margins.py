"""Where profit comes from: its change from quarter to quarter, and by customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginscope.functions.expressions import pct

# What stands between gross revenue and net profit.
PARTS = {
    "discount": "discount_amount",
    "goods": "total_cogs",
    "shipping": "allocated_shipping_cost",
    "fee": "allocated_payment_fee",
    "refund": "allocated_refund",
}


def margin_bridge(fact: DataFrame) -> DataFrame:
    """How much each part of the costs moved the net margin from one quarter to the next.

    ``fact`` has one row per line; lines whose profit is unknown are left out.  A part's
    share is its percentage of gross revenue, and a change is the difference from the latest
    earlier quarter.  The five changes of shares add up to minus ``margin_change``.  Orders
    without a date form a row of their own, without changes.
    """
    gross = F.sum("gross_revenue")
    quarters = (
        fact.filter("net_profit is not null")
        .groupBy(F.year("order_date").alias("year"), F.quarter("order_date").alias("quarter"))
        .agg(
            F.count_distinct("order_id").alias("orders"),
            pct(F.sum("net_profit"), gross).alias("net_margin_pct"),
            *[pct(F.sum(column), gross).alias(part) for part, column in PARTS.items()],
        )
    )
    before = Window.partitionBy(F.col("year").isNull()).orderBy("year", "quarter")  # a row for each quarter
    change = lambda column: F.col(column) - F.lag(column).over(before)
    return quarters.select(
        "year", "quarter", "orders", change("orders").alias("orders_change"),
        "net_margin_pct", change("net_margin_pct").alias("margin_change"),
        *[change(part).alias(f"{part}_change") for part in PARTS],
    )


def customer_profitability(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders, revenue, leakage and profit of every customer, also of those without orders.

    ``fact`` has one row per line.  It is summed up by order before it is summed up by
    customer, so the lines of an account that places many orders are spread over all tasks.
    """
    measures = ("gross_revenue", "total_leakage", "net_profit")
    by_order = fact.groupBy("customer_id", "order_id").agg(
        F.min("order_date").alias("_first"), F.max("order_date").alias("_last"), *[F.sum(m).alias(m) for m in measures]
    )
    by_customer = by_order.groupBy("customer_id").agg(
        F.count("order_id").alias("_orders"), F.min("_first").alias("first_order"), F.max("_last").alias("last_order"),
        *[F.sum(m).alias(m) for m in measures],
    )
    return customers.select("customer_id", "segment").join(by_customer, "customer_id", "left").select(
        "customer_id", "segment", F.coalesce("_orders", F.lit(0)).cast("bigint").alias("orders"), "first_order", "last_order",
        F.col("gross_revenue").cast("decimal(30,2)").alias("gross_revenue"), "total_leakage", "net_profit",
        pct(F.col("total_leakage"), F.col("gross_revenue")).alias("leakage_rate"),
    )
