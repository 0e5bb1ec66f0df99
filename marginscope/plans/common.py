"""Aggregates and ranks shared by the analyses.

Ranks are taken over the *unrounded* aggregate, leave gaps after ties and are
returned as ``bigint``; NULL placement is always explicit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginscope.functions.expressions import pct


def leakage_sum() -> Column:
    return F.sum("total_leakage")


def gross_sum() -> Column:
    return F.sum("gross_revenue")


def leakage_rate() -> Column:
    """100 * summed leakage / summed gross revenue, NULL when the gross sum is 0."""
    return pct(F.sum("total_leakage"), F.sum("gross_revenue"))


def refunded_rows() -> Column:
    """Rows in an order with any refund: the refund is spread over every line."""
    return F.count_if(F.col("allocated_refund") > 0)


def ordered(col: str, descending: bool, nulls_first: bool) -> Column:
    c = F.col(col)
    if descending:
        return c.desc_nulls_first() if nulls_first else c.desc_nulls_last()
    return c.asc_nulls_first() if nulls_first else c.asc_nulls_last()


def rank_groups(
    grouped: DataFrame,
    by: str,
    name: str,
    descending: bool = True,
    nulls_first: bool = True,
    dense: bool = False,
    partition: list[str] | None = None,
) -> DataFrame:
    """Rank an already aggregated result whose row count is bounded by a label's
    cardinality (channels, regions, segments, categories, reasons).  Larger
    groupings use :func:`marginscope.operators.ranking.rank_by`."""
    w = Window.partitionBy(*(partition or [])).orderBy(ordered(by, descending, nulls_first))
    fn = F.dense_rank() if dense else F.rank()
    return grouped.withColumn(name, fn.over(w).cast("bigint"))
