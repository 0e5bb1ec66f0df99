"""The item-level profitability fact.

One row per cleaned order line whose order, customer and product exist, with
revenue, cost of goods, the spread order costs and refunds, profit and leakage.
Leakage is what is lost after the sale: discount + shipping + payment fee +
refund; cost of goods is not leakage.

With ``fan_out=True`` (the published definition) a line repeats once per
discount it carries and once per refund of the same order and product, so sums
over the fact count such a line more than once.  ``fan_out=False`` keeps one row
per line: the discount with the lowest id and the greatest refund reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginscope.operators.allocation import allocation_columns, order_totals, refund_totals
from marginscope.operators.cleaning import Cleaned, fill_discount_labels, fill_refund_reasons
from marginscope.schemas import FLAT_FACT_DDL, columns_of
from marginscope.session import prepare_joins
from marginscope.sources.io import gather_months

FLAT_FACT_COLUMNS = columns_of(FLAT_FACT_DDL)


def priced_lines(
    cleaned: Cleaned,
    discounts: DataFrame | None = None,
    refunds: DataFrame | None = None,
    by_month: bool = False,
) -> DataFrame:
    """Lines joined to their order, its customer and the product, with allocations.

    ``discounts`` (keyed by order_item_id) and ``refunds`` (keyed by order_id and
    product_id) are left-joined when given; they may repeat a line.  The order
    total and the refund total are taken over *all* cleaned lines and refunds of
    the order before any join, so repeats never change a weight and a line left
    out for a missing product keeps its share.

    The joins are ordered to move as few bytes as possible.  Discounts and products join
    the narrow lines first.  Then the lines move once more, by order, and everything
    keyed by order joins them where they are, the wide order headers included.
    Customers join order ids alone, which then carry three labels back.  Adaptive
    execution turns any of these into a broadcast once the real size of a side is known
    to be small, and splits partitions of hot keys (the wholesale customer, the
    best-selling product).

    With ``by_month``, lines get their ``order_month`` and are gathered by it before the
    allocations are worked out, as these would make them wider.  They are stored for that
    at once (see :func:`marginscope.sources.io.gather_months`).
    """
    prepare_joins(cleaned.order_items.sparkSession)
    items = cleaned.order_items.filter(F.col("order_id").isNotNull())
    orders = cleaned.orders.select(
        "order_id", "customer_id", "order_date", "region", "channel", "shipping_cost", "payment_fee"
    )
    customers = cleaned.customers.select("customer_id", "signup_date", "segment", "country")
    placed_by = orders.select("order_id", "customer_id").join(customers, "customer_id").drop("customer_id")
    products = cleaned.products.select(
        "product_id", "product_name", "category", "subcategory", "cogs"
    )
    lines = items if discounts is None else items.join(discounts, "order_item_id", "left")
    lines = lines.join(products, "product_id")
    if refunds is not None:
        # dealt out by order alone, both sides suit this join and those that follow
        lines = lines.repartition("order_id").join(refunds.repartition("order_id"), ["order_id", "product_id"], "left")
    lines = (
        lines.join(orders, "order_id")
        .join(placed_by, "order_id")
        .join(order_totals(items), "order_id")
        .join(refund_totals(cleaned.refunds), "order_id", "left")
    )
    if by_month:
        # what the lines of an order share comes first, where compression finds it repeated
        shared = [*orders.columns, *placed_by.columns[1:], "order_total", "total_refund"]
        lines = gather_months(lines.select(*shared, *[c for c in lines.columns if c not in shared]))
    return lines.withColumns(allocation_columns())


def _measures(df: DataFrame) -> DataFrame:
    """Revenue, cost of goods, profit and leakage of a line (NULL operands give NULL)."""
    gross_profit = (F.col("total_price") - F.col("total_cogs")).cast("double")
    allocations = (
        F.col("allocated_shipping_cost") + F.col("allocated_payment_fee") + F.col("allocated_refund")
    )
    return df.withColumns(
        {
            "gross_revenue": (F.col("quantity") * F.col("unit_price")).cast("decimal(20,2)"),
            "total_cogs": (F.col("cogs") * F.col("quantity")).cast("decimal(20,2)"),
        }
    ).withColumns(
        {
            "net_revenue": F.col("total_price"),
            "gross_profit": gross_profit,
            "net_profit": gross_profit - allocations,
            "total_leakage": F.col("discount_amount").cast("double") + allocations,
        }
    )


def flat_fact(cleaned: Cleaned, fan_out: bool = True, by_month: bool = False) -> DataFrame:
    """The denormalised item-level profitability fact (30 columns).

    Refund reasons missing in the source read 'Not As Described' here, and a line
    whose discount type or campaign is missing reads 'No Discount' / 'No
    Campaign'.  With ``by_month``, rows come gathered by a further column
    ``order_month``, ready to be stored.
    """
    refunds = fill_refund_reasons(cleaned.refunds)
    discounts = cleaned.discounts
    if fan_out:
        disc = discounts.select("order_item_id", "discount_type", "campaign_name", "discount_rate")
        refs = refunds.select("order_id", "product_id", F.col("reason").alias("refund_reason"))
    else:
        first = F.min(F.struct("discount_id", "discount_type", "campaign_name", "discount_rate"))
        disc = discounts.groupBy("order_item_id").agg(first.alias("d")).select(
            "order_item_id", "d.discount_type", "d.campaign_name", "d.discount_rate"
        )
        refs = refunds.groupBy("order_id", "product_id").agg(F.max("reason").alias("refund_reason"))
    fact = priced_lines(cleaned, disc, refs, by_month)
    return fill_discount_labels(_measures(fact)).select(*FLAT_FACT_COLUMNS, *["order_month"] * by_month)
