"""Order-level totals and the spreading of order costs over order lines.

Shipping cost, payment fee and all refunds of an order are spread over its lines
in proportion to each line's net revenue (its ``total_price``).  Totals are
aggregated per order *before* any join that could repeat a line, so stacked
discounts and repeated refunds never inflate the weights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def order_totals(items: DataFrame) -> DataFrame:
    """``order_total`` = sum of line totals per non-NULL order_id (NULL totals skipped)."""
    return (
        items.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("total_price").cast("decimal(22,2)").alias("order_total"))
    )


def refund_totals(refunds: DataFrame) -> DataFrame:
    """``total_refund`` = sum of all refund amounts per non-NULL order_id, whatever product."""
    return (
        refunds.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("refund_amount").cast("decimal(20,2)").alias("total_refund"))
    )


def product_refunds(refunds: DataFrame) -> DataFrame:
    """One row per (order_id, product_id): summed amount and the greatest reason.

    The reason is the greatest non-NULL one in code-point order, NULL if all are
    NULL.  Both aggregates combine partially before the shuffle.
    """
    return (
        refunds.filter(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("order_id", "product_id")
        .agg(
            F.sum("refund_amount").cast("decimal(20,2)").alias("refund_amount"),
            F.max("reason").alias("reason"),
        )
    )


def allocation_columns(
    net: str = "total_price",
    total: str = "order_total",
    shipping: str = "shipping_cost",
    fee: str = "payment_fee",
    refund: str = "total_refund",
) -> dict[str, Column]:
    """Weight and the three allocations of a line, given its order's amounts.

    ``item_weight`` is NULL when the order total is 0 or NULL or the line total
    is NULL; shipping and fee shares are then NULL too, and so is a share whose
    order amount is NULL.  The refund share is 0 when the order has no refund or
    the weight is NULL.  Shares are weight times amount in double precision.
    """
    n, t = F.col(net), F.col(total)
    weight = F.when((t != 0) & n.isNotNull(), n.cast("double") / t.cast("double"))
    return {
        "item_weight": weight,
        "allocated_shipping_cost": weight * F.col(shipping).cast("double"),
        "allocated_payment_fee": weight * F.col(fee).cast("double"),
        "allocated_refund": F.coalesce(weight * F.col(refund).cast("double"), F.lit(0.0)),
    }


def allocate_costs(orders: DataFrame, items: DataFrame, refunds: DataFrame) -> DataFrame:
    """Spread each order's shipping cost, payment fee and total refunds over its lines.

    One row per line whose order_id matches an order of ``orders``.  All inputs
    are keyed by order_id, so the lines are shuffled once and every join runs on
    the same partitioning.
    """
    headers = orders.select("order_id", "shipping_cost", "payment_fee")
    lines = items.select("order_item_id", "order_id", "total_price")
    joined = (
        lines.join(headers, "order_id")
        .join(order_totals(items), "order_id")
        .join(refund_totals(refunds), "order_id", "left")
    )
    return joined.select("order_item_id", "order_id", *[
        c.alias(name) for name, c in allocation_columns().items()
    ])
