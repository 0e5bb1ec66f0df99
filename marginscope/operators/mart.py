"""The star schema: customer, product and date dimensions, an order-grain fact
built from header amounts and an item-grain fact built from the lines.

Dimensions use natural keys and keep no history.  The mart reads the cleaned
tables with refund reasons as recorded (NULL kept) and discount labels unfilled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginscope.operators.allocation import product_refunds, refund_totals
from marginscope.operators.cleaning import Cleaned
from marginscope.operators.facts import _measures, priced_lines

FACT_ORDER_ITEMS_COLUMNS = [
    "order_item_id", "order_id", "product_id", "customer_id", "date_id", "region", "channel",
    "segment", "country", "signup_date", "category", "subcategory", "product_name",
    "discount_type", "campaign_name", "discount_rate", "refund_reason", "quantity", "unit_price",
    "gross_revenue", "discount_amount", "net_revenue", "total_cogs", "item_weight",
    "allocated_shipping_cost", "allocated_payment_fee", "allocated_refund", "refund_amount",
    "refund_reason_direct", "gross_profit", "net_profit", "total_leakage",
]


def dim_customers(customers: DataFrame) -> DataFrame:
    """Customer dimension: the four cleaned customer columns."""
    return customers.select("customer_id", "signup_date", "segment", "country")


def dim_products(products: DataFrame) -> DataFrame:
    """Product dimension: the five cleaned product columns."""
    return products.select("product_id", "product_name", "category", "subcategory", "cogs")


def dim_dates(orders: DataFrame, date_col: str = "order_date") -> DataFrame:
    """One row per day from the earliest to the latest order date, both included.

    Month and day names are English and padded to nine characters, the week is
    the ISO week while the year stays the calendar year, and Sunday is day 0.
    Only the two end dates leave the aggregate; the calendar is generated from
    them, so its size follows the date span, not the number of orders.
    """
    span = orders.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    days = span.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("date_id")
    )
    d = F.col("date_id")
    return days.select(
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.rpad(F.date_format(d, "MMMM"), 9, " ").alias("month_name"),
        F.weekofyear(d).alias("week"),
        (F.dayofweek(d) - 1).alias("day_of_week"),
        F.rpad(F.date_format(d, "EEEE"), 9, " ").alias("day_name"),
    )


def fact_orders(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Order-grain fact from header amounts, one row per cleaned order.

    contribution_margin = net - shipping - fee; total_refund sums all refunds of
    the order (0 if none); total_leakage = discount + shipping + fee + refunds;
    leakage_rate_pct = 100 * leakage / gross, NULL when gross is 0.  Cost of
    goods plays no part.
    """
    rt = refund_totals(refunds)
    o = orders.join(rt, "order_id", "left")
    total_refund = F.coalesce(F.col("total_refund"), F.lit(0).cast("decimal(20,2)"))
    leakage = (
        F.col("discount_amount") + F.col("shipping_cost") + F.col("payment_fee") + total_refund
    ).cast("decimal(22,2)")
    rate = F.round(F.try_divide(F.lit(100) * leakage, F.col("gross_revenue")), 2)
    return o.select(
        "order_id",
        "customer_id",
        F.col("order_date").alias("date_id"),
        "region",
        "channel",
        "gross_revenue",
        "discount_amount",
        "net_revenue",
        "shipping_cost",
        "payment_fee",
        (F.col("net_revenue") - F.col("shipping_cost") - F.col("payment_fee"))
        .cast("decimal(14,2)")
        .alias("contribution_margin"),
        total_refund.alias("total_refund"),
        leakage.alias("total_leakage"),
        F.when(F.col("gross_revenue") != 0, rate).cast("decimal(20,2)").alias("leakage_rate_pct"),
    )


def fact_order_items(cleaned: Cleaned) -> DataFrame:
    """Item-grain fact: one row per included line times each of its discounts.

    Refunds are collapsed per (order, product) first, so they never repeat rows;
    ``refund_amount`` is that sum (0 if none) and both reason columns hold the
    greatest recorded reason.  A line whose product sits on two lines of one
    order shows the same refund_amount on both.
    """
    disc = cleaned.discounts.select("order_item_id", "discount_type", "campaign_name", "discount_rate")
    pr = product_refunds(cleaned.refunds).select(
        "order_id",
        "product_id",
        F.col("refund_amount").alias("pair_refund"),
        F.col("reason").alias("refund_reason"),
    )
    fact = _measures(priced_lines(cleaned, disc, pr)).withColumns(
        {
            "date_id": F.col("order_date"),
            "refund_amount": F.coalesce("pair_refund", F.lit(0).cast("decimal(20,2)")),
            "refund_reason_direct": F.col("refund_reason"),
        }
    )
    return fact.select(*FACT_ORDER_ITEMS_COLUMNS)
