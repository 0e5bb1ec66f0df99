"""Cleaning of the six shop tables.

Each cleaner is a narrow projection or filter, except order cleaning, which
needs one aggregation by ``order_id`` to collapse repeated rows and to find ids
that arrived with conflicting contents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginscope.functions.expressions import keep_or_title_case, null_safe_true, title_case
from marginscope.schemas import columns_of, SOURCE_DDL

ORDER_COLUMNS = columns_of(SOURCE_DDL["orders"])

# Labels kept exactly as written (after trimming) instead of being title-cased.
KEEP_SEGMENTS = ["VIP"]
KEEP_COUNTRIES = ["USA", "UK"]

# Fill values used on the analysis branch.
NO_CAMPAIGN = "No Campaign"
NO_DISCOUNT = "No Discount"
DEFAULT_REFUND_REASON = "Not As Described"


def _order_versions(orders: DataFrame) -> DataFrame:
    """One row per order_id with the smallest and largest version of its row.

    Struct ordering compares field by field with NULL equal to NULL, so the two
    are equal exactly when every raw row of the id is identical.  ``min`` and
    ``max`` aggregate partially before the shuffle, so a heavily repeated id
    costs no more than any other.
    """
    row = F.struct(*[F.col(c) for c in ORDER_COLUMNS if c != "order_id"])
    return orders.groupBy("order_id").agg(F.min(row).alias("lo"), F.max(row).alias("hi"))


def with_order_id_in(rows: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose order_id, NULL included, is among ``ids``, or with ``left_anti`` is not."""
    listed = ids.select(F.col("order_id").alias("_listed"))
    return rows.join(listed, F.col("order_id").eqNullSafe(F.col("_listed")), how)


def collapse_orders(orders: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Keep one row per order_id whose raw rows are all identical; drop conflicting ids.

    ``repeated`` holds the order ids that occur more than once, where they are already
    known.  Only their rows are compared then, and all others stay where they are.
    """
    if repeated is not None:
        once = with_order_id_in(orders, repeated, "left_anti").select(*ORDER_COLUMNS)
        return once.unionByName(collapse_orders(with_order_id_in(orders, repeated)))
    v = _order_versions(orders)
    return v.filter(F.col("lo").eqNullSafe(F.col("hi"))).select("order_id", "lo.*")


def quarantined_orders(orders: DataFrame) -> DataFrame:
    """Every distinct raw version of an order_id that arrived with conflicting rows.

    ``versions`` is the number of distinct rows of that id.  Only the few
    conflicting ids are de-duplicated in full; the rest are discarded after the
    per-id aggregate.
    """
    conflicting = (
        _order_versions(orders)
        .filter(~F.col("lo").eqNullSafe(F.col("hi")))
        .select("order_id")
    )
    rows = orders.join(conflicting, "order_id", "left_semi").select(*ORDER_COLUMNS).distinct()
    counts = rows.groupBy("order_id").agg(F.count(F.lit(1)).alias("versions"))
    return rows.join(counts, "order_id").select(*ORDER_COLUMNS, "versions")


def unbalanced_or_negative(orders: DataFrame) -> F.Column:
    """True for a row to delete: negative gross or net, or net != gross - discount.

    A comparison with a NULL operand never deletes.
    """
    return (
        null_safe_true(F.col("gross_revenue") < 0)
        | null_safe_true(F.col("net_revenue") < 0)
        | null_safe_true(F.col("net_revenue") != F.col("gross_revenue") - F.col("discount_amount"))
    )


def clean_order_labels(orders: DataFrame) -> DataFrame:
    """Title-case region and channel."""
    return orders.withColumns({"region": title_case("region"), "channel": title_case("channel")})


def drop_negative_orders(orders: DataFrame) -> DataFrame:
    """Remove orders with negative gross or net revenue; NULLs are kept."""
    return orders.filter(
        ~(null_safe_true(F.col("gross_revenue") < 0) | null_safe_true(F.col("net_revenue") < 0))
    )


def drop_unbalanced_orders(orders: DataFrame) -> DataFrame:
    """Remove orders whose net differs from gross minus discount; NULLs are kept."""
    return orders.filter(
        ~null_safe_true(F.col("net_revenue") != F.col("gross_revenue") - F.col("discount_amount"))
    )


def clean_orders(orders: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Cleaned order headers, one row per kept order_id.

    Identical repeated rows count once, an id with conflicting versions is left
    out (see :func:`quarantined_orders`), negative or unbalanced rows are
    deleted, and region and channel are title-cased.  Orders without lines are
    kept.  Cleaning the result again changes nothing.  For ``repeated`` see
    :func:`collapse_orders`.
    """
    collapsed = collapse_orders(orders, repeated)
    kept = drop_unbalanced_orders(drop_negative_orders(collapsed))
    return clean_order_labels(kept).select(*ORDER_COLUMNS)


def repair_item_totals(items: DataFrame) -> DataFrame:
    """Recompute every line's total as quantity * unit_price - discount_amount.

    Exact in cents, NULL when an operand is NULL, possibly negative.  No row is
    removed and order headers are not touched.
    """
    total = (F.col("quantity") * F.col("unit_price") - F.col("discount_amount")).cast("decimal(12,2)")
    return items.withColumn("total_price", total)


def clean_products(products: DataFrame) -> DataFrame:
    """Title-case product name and category; trim and upper-case the subcategory."""
    return products.withColumns(
        {
            "product_name": title_case("product_name"),
            "category": title_case("category"),
            "subcategory": F.upper(F.trim("subcategory")),
        }
    )


def clean_customers(customers: DataFrame) -> DataFrame:
    """Title-case segment and country, keeping the exact acronyms VIP, USA and UK."""
    return customers.withColumns(
        {
            "segment": keep_or_title_case("segment", KEEP_SEGMENTS),
            "country": keep_or_title_case("country", KEEP_COUNTRIES),
        }
    )


def clean_discounts(discounts: DataFrame) -> DataFrame:
    """Title-case discount type and campaign; an ad-hoc (NULL) campaign is 'No Campaign'."""
    return discounts.withColumns(
        {
            "discount_type": title_case("discount_type"),
            "campaign_name": F.coalesce(title_case("campaign_name"), F.lit(NO_CAMPAIGN)),
        }
    )


def clean_refunds(refunds: DataFrame) -> DataFrame:
    """Title-case the refund reason; NULL stays NULL."""
    return refunds.withColumn("reason", title_case("reason"))


def fill_refund_reasons(refunds: DataFrame, default: str = DEFAULT_REFUND_REASON) -> DataFrame:
    """Replace a missing refund reason, for the analysis branch only."""
    return refunds.withColumn("reason", F.coalesce(F.col("reason"), F.lit(default)))


def fill_discount_labels(fact: DataFrame) -> DataFrame:
    """Where either discount label is NULL, set both to 'No Discount' / 'No Campaign'."""
    missing = F.col("discount_type").isNull() | F.col("campaign_name").isNull()
    return fact.withColumns(
        {
            "discount_type": F.when(missing, F.lit(NO_DISCOUNT)).otherwise(F.col("discount_type")),
            "campaign_name": F.when(missing, F.lit(NO_CAMPAIGN)).otherwise(F.col("campaign_name")),
        }
    )


@dataclass(frozen=True)
class Cleaned:
    """The six cleaned tables; ``refunds`` keeps NULL reasons."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame
    discounts: DataFrame
    refunds: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "customers": self.customers,
            "products": self.products,
            "orders": self.orders,
            "order_items": self.order_items,
            "discounts": self.discounts,
            "refunds": self.refunds,
        }


def clean_all(sources: dict[str, DataFrame], repeated: DataFrame | None = None) -> Cleaned:
    """Clean all six source tables.  Deleted orders do not cascade to their lines
    or refunds; the fact joins leave those out and the link audit counts them.
    For ``repeated`` see :func:`collapse_orders`."""
    return Cleaned(
        customers=clean_customers(sources["customers"]),
        products=clean_products(sources["products"]),
        orders=clean_orders(sources["orders"], repeated),
        order_items=repair_item_totals(sources["order_items"]),
        discounts=clean_discounts(sources["discounts"]),
        refunds=clean_refunds(sources["refunds"]),
    )
