"""Drill-downs into one category, subcategory or channel of the flat fact.

Filter values are matched exactly and case-sensitively against the cleaned
labels.  Refund profiles rank by refund value; reason breakdowns are sorted by
row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginscope.functions.expressions import pct, round2
from marginscope.operators.ranking import rank_by
from marginscope.plans.analysis import leakage_by_type, refund_profile
from marginscope.plans.common import leakage_rate, rank_groups


def _slice(fact: DataFrame, **labels: str) -> DataFrame:
    cond = F.lit(True)
    for col, value in labels.items():
        cond = cond & (F.col(col) == F.lit(value))
    return fact.filter(cond)


def refunds_by_subcategory(fact: DataFrame, category: str = "Clothing") -> DataFrame:
    """Refund profile of the subcategories of one category."""
    g = refund_profile(_slice(fact, category=category), ["subcategory"])
    g = rank_groups(g, "_v", "rank")
    return g.select(
        "subcategory", "total_items", "refunds_count", "total_refund_value", "refund_rate", "rank"
    ).orderBy("rank", "subcategory")


def refunds_by_product(
    fact: DataFrame, category: str = "Clothing", subcategory: str = "C"
) -> DataFrame:
    """Refund profile of the product names in one category and subcategory.

    Products sharing a name are merged; names can be many, so the rank is
    distributed.
    """
    g = refund_profile(_slice(fact, category=category, subcategory=subcategory), ["product_name"])
    g = rank_by(g, "_v", "rank", descending=True, nulls_first=True)
    return g.select(
        "product_name", "total_items", "refunds_count", "total_refund_value", "refund_rate", "rank"
    ).orderBy("rank", "product_name")


def refunds_by_region_segment(fact: DataFrame, category: str = "Clothing") -> DataFrame:
    """Refund profile of one category by region, segment and refund reason.

    Lines without a refund of their own have a NULL reason and form their own
    group.
    """
    keys = ["region", "segment", "refund_reason"]
    g = refund_profile(_slice(fact, category=category), keys)
    g = rank_groups(g, "_v", "rank")
    return g.select(*keys, "refunds_count", "total_refund_value", "refund_rate", "rank").orderBy(
        "rank", *keys
    )


def refund_reasons(fact: DataFrame, denominator: str = "rows") -> DataFrame:
    """Refunded rows by refund reason with a percentage.

    ``denominator='rows'`` makes the percentage each reason's share of refunded
    rows; ``'groups'`` divides the row count by the number of reason groups, as
    in the published report, so it can exceed 100.
    """
    g = (
        fact.filter(F.col("allocated_refund") > 0)
        .groupBy(F.col("refund_reason").alias("reason"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("refund_count"),
            round2(F.sum("allocated_refund")).alias("total_refund_value"),
        )
    )
    everything = Window.partitionBy()
    if denominator == "groups":
        base = F.count(F.lit(1)).over(everything)
    elif denominator == "rows":
        base = F.sum("refund_count").over(everything)
    else:
        raise ValueError("denominator must be 'rows' or 'groups'")
    return g.withColumn("reason_pct", round2(pct(F.col("refund_count"), base))).orderBy(
        F.col("refund_count").desc(), F.col("reason").asc_nulls_first()
    )


def subcategory_refund_reasons(
    fact: DataFrame, category: str = "Clothing", subcategory: str = "C", denominator: str = "groups"
) -> DataFrame:
    """Refund reasons in one category and subcategory; by default the percentage
    divides by the number of reason groups."""
    return refund_reasons(_slice(fact, category=category, subcategory=subcategory), denominator)


def channel_leakage_by_type(fact: DataFrame, channel: str = "Mobile") -> DataFrame:
    """Commercial and operational leakage for one channel."""
    return leakage_by_type(_slice(fact, channel=channel))


def channel_segments(fact: DataFrame, channel: str = "Mobile") -> DataFrame:
    """Refund profile and leakage rate of the segments within one channel."""
    s = _slice(fact, channel=channel)
    g = refund_profile(s, ["segment"], "total_refund_value", leakage_rate().alias("_lr"))
    g = rank_groups(g.withColumn("leakage_rate_pct", round2(F.col("_lr"))), "_v", "rank")
    return g.select(
        "segment",
        "total_items",
        "refunds_count",
        "total_refund_value",
        "refund_rate",
        "leakage_rate_pct",
        "rank",
    ).orderBy("rank", "segment")


def channel_categories(fact: DataFrame, channel: str = "Mobile") -> DataFrame:
    """Categories within one channel ranked by leakage rate."""
    g = _slice(fact, channel=channel).groupBy("category").agg(
        F.sum("total_leakage").alias("_s"), leakage_rate().alias("_r")
    )
    g = rank_groups(g, "_r", "leakage_rank")
    return g.select(
        "category",
        round2(F.col("_s")).alias("total_leakage"),
        round2(F.col("_r")).alias("leakage_rate"),
        "leakage_rank",
    ).orderBy("leakage_rank", "category")


def discounts_vs_refunds(
    fact: DataFrame, channel: str = "Mobile", category: str = "Electronics"
) -> DataFrame:
    """Discounts against refunds in one channel and category; one row."""
    s = _slice(fact, channel=channel, category=category)
    d, r, g = F.sum("discount_amount"), F.sum("allocated_refund"), F.sum("gross_revenue")
    return s.agg(
        round2(d).alias("total_discounts"),
        round2(r).alias("total_refunds"),
        round2(pct(d, g)).alias("discount_rate_pct"),
        round2(pct(r, g)).alias("refund_rate_pct"),
    )


def channel_refund_reasons(
    fact: DataFrame, channel: str = "Mobile", category: str = "Electronics"
) -> DataFrame:
    """Refund reasons in one channel and category, as true shares of refunded rows."""
    return refund_reasons(_slice(fact, channel=channel, category=category), "rows")


def refund_root_causes(fact: DataFrame) -> DataFrame:
    """Each refund reason's share of refund value, in every channel of a category and every
    subcategory of a category.

    ``slice_type`` tells which of the two ``slice_value`` is; each kind covers the whole refund
    value once.  The NULL reason stands for lines that only share an order with a refunded
    product.  The fact is read once and summed up by all labels before it is cut both ways.
    """
    slices = ("channel", "subcategory")
    cells = fact.filter(F.col("allocated_refund") > 0).groupBy("category", *slices, "refund_reason").agg(
        F.sum("allocated_refund").alias("_v")
    )
    kinds = F.array(*[F.struct(F.lit(s).alias("slice_type"), F.col(s).alias("slice_value")) for s in slices])
    keys = ["slice_type", "category", "slice_value"]
    return (
        cells.select("category", "refund_reason", "_v", F.inline(kinds))
        .groupBy(*keys, "refund_reason")
        .agg(F.sum("_v").alias("refund_value"))
        .withColumn("value_pct", pct(F.col("refund_value"), F.sum("refund_value").over(Window.partitionBy(*keys))))
    )
