"""The business questions over the flat fact.

Every function takes the flat fact (as built by
:func:`marginscope.operators.facts.flat_fact`) and returns a small result.
Money and ratios are rounded half away from zero to two places; ranks use the
unrounded values.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginscope.functions.expressions import pct, ratio, round2, whole_months
from marginscope.operators.ranking import MAX_RANGES, range_cuts, rank_by, stable, value_offsets, with_range
from marginscope.plans.common import leakage_rate, rank_groups, refunded_rows


def leakage_total(fact: DataFrame) -> DataFrame:
    """Total leakage and its rate against gross revenue; one row (NULLs when empty)."""
    return fact.agg(
        round2(F.sum("total_leakage")).alias("total_leakage"),
        round2(leakage_rate()).alias("leakage_rate"),
    )


def leakage_by_type(fact: DataFrame) -> DataFrame:
    """Commercial (discount + refund) and operational (shipping + fee) leakage.

    Each pair is added per row before summing, so a row with a NULL in the pair
    adds nothing to that sum.
    """
    commercial = F.sum(F.col("discount_amount").cast("double") + F.col("allocated_refund"))
    operational = F.sum(F.col("allocated_shipping_cost") + F.col("allocated_payment_fee"))
    gross = F.sum("gross_revenue")
    return fact.agg(
        round2(commercial).alias("commercial_leakage"),
        round2(operational).alias("operational_leakage"),
        round2(pct(commercial, gross)).alias("commercial_leakage_pct"),
        round2(pct(operational, gross)).alias("operational_leakage_pct"),
    )


def leakage_by_quarter(fact: DataFrame, by_year: bool = False) -> DataFrame:
    """Quarter-over-quarter trend: leakage, rate, the previous quarter's values
    and the change in (rounded) rate.  Quarters ignore the year unless
    ``by_year``, in which case a ``year`` column leads."""
    keys = ["year", "quarter"] if by_year else ["quarter"]
    cols = {"quarter": F.quarter("order_date")}
    if by_year:
        cols["year"] = F.year("order_date")
    q = (
        fact.withColumns(cols)
        .groupBy(*keys)
        .agg(
            round2(F.sum("total_leakage")).alias("total_leakage"),
            round2(leakage_rate()).alias("leakage_rate"),
        )
    )
    # Quarters run in ascending order with a NULL quarter (no order date) last.
    w = Window.orderBy(*[F.col(k).asc_nulls_last() for k in keys])
    q = q.withColumns(
        {
            "prev_leakage": F.lag("total_leakage").over(w),
            "prev_leakage_rate": F.lag("leakage_rate").over(w),
        }
    )
    q = q.withColumn("leakage_change", round2(F.col("leakage_rate") - F.col("prev_leakage_rate")))
    return q.select(
        *keys, "total_leakage", "prev_leakage", "leakage_rate", "prev_leakage_rate", "leakage_change"
    ).orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def leakage_by_channel(fact: DataFrame) -> DataFrame:
    """Channels ranked by leakage amount, largest first (NULL sum first)."""
    g = fact.groupBy("channel").agg(F.sum("total_leakage").alias("_s"), leakage_rate().alias("_r"))
    g = rank_groups(g, "_s", "rank", descending=True, nulls_first=True)
    return g.select(
        "channel",
        round2(F.col("_s")).alias("channel_leakage"),
        round2(F.col("_r")).alias("leakage_rate"),
        "rank",
    ).orderBy("rank", "channel")


def profit_by_region(fact: DataFrame) -> DataFrame:
    """Regions ranked by net profit, least profitable first (NULL sum last)."""
    g = fact.groupBy("region").agg(F.sum("net_profit").alias("_s"), leakage_rate().alias("_r"))
    g = rank_groups(g, "_s", "rank", descending=False, nulls_first=False)
    return g.select(
        "region",
        round2(F.col("_s")).alias("region_profit"),
        round2(F.col("_r")).alias("leakage_rate"),
        "rank",
    ).orderBy("rank", "region")


def leakage_by_segment(fact: DataFrame) -> DataFrame:
    """Segments ranked by leakage rate, with average leakage per distinct order."""
    g = fact.groupBy("segment").agg(
        leakage_rate().alias("_r"),
        ratio(F.sum("total_leakage"), F.count_distinct("order_id")).alias("_a"),
    )
    g = rank_groups(g, "_r", "leakage_rank", descending=True, nulls_first=True)
    return g.select(
        "segment",
        round2(F.col("_r")).alias("leakage_rate"),
        round2(F.col("_a")).alias("avg_leakage_per_order"),
        "leakage_rank",
    ).orderBy("leakage_rank", "segment")


def refund_profile(
    fact: DataFrame, keys: list[str], value_name: str = "total_refund_value", *extra: Column
) -> DataFrame:
    """Rows, refunded rows, refund value and refunded share per group, unranked.

    A row counts as refunded when its order has any refund, since refunds are
    spread over all lines of the order.
    """
    return fact.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("total_items"),
        refunded_rows().cast("bigint").alias("refunds_count"),
        F.sum("allocated_refund").alias("_v"),
        *extra,
    ).withColumns(
        {
            value_name: round2(F.col("_v")),
            "refund_rate": round2(ratio(F.col("refunds_count"), F.col("total_items"))),
        }
    )


def refunds_by_category(fact: DataFrame) -> DataFrame:
    """Categories ranked by refund value, with how many rows sit in refunded orders."""
    g = refund_profile(fact, ["category"], "total_refund_amount")
    g = rank_groups(g, "_v", "refund_rank", descending=True, nulls_first=True)
    return g.select(
        "category", "total_items", "refunds_count", "refund_rate", "total_refund_amount", "refund_rank"
    ).orderBy("refund_rank", "category")


def exact_gross_profit() -> Column:
    """Summed gross profit as a decimal, so that exactly no profit is exactly 0."""
    return F.sum(F.col("net_revenue") - F.col("total_cogs"))


def campaign_margin(fact: DataFrame) -> DataFrame:
    """Campaigns ranked by discount per unit of gross profit.

    The ratio is NULL where gross profit is not positive, and those campaigns
    come first: they spend discount without earning anything.
    """
    g = fact.groupBy("campaign_name").agg(
        F.sum("discount_amount").alias("_d"), exact_gross_profit().alias("_p")
    )
    g = g.withColumn("_ratio", F.when(F.col("_p") > 0, F.col("_d").cast("double") / F.col("_p")))
    g = rank_groups(g, "_ratio", "campaign_rank", descending=True, nulls_first=True)
    return g.select(
        "campaign_name",
        round2(F.col("_d")).alias("discount_total"),
        round2(F.col("_p")).alias("gross_profit_total"),
        round2(F.col("_ratio")).alias("discount_to_profit_ratio"),
        "campaign_rank",
    ).orderBy("campaign_rank", "campaign_name")


def _below(d: Column, g: Column, edge: Decimal) -> Column:
    """d / g < edge, compared exactly by cross-multiplying decimals (g != 0)."""
    e = F.lit(edge).cast("decimal(10,4)")
    return F.when(g > 0, d < e * g).otherwise(d > e * g)


def discount_bucket(d: Column, g: Column, low: Decimal, high: Decimal) -> Column:
    """'Low', 'Medium' or 'High' by the discount ``d`` as a share of the gross revenue ``g``;
    'Low' too where there is no share."""
    no_rate = d.isNull() | g.isNull() | (g == 0)
    return (
        F.when(no_rate | _below(d, g, low), F.lit("Low"))
        .when(_below(d, g, high), F.lit("Medium"))
        .otherwise(F.lit("High"))
    )


def order_discount_buckets(fact: DataFrame, edges=("0.1", "0.3")) -> DataFrame:
    """Per order: discount rate bucket, quantity, gross revenue and net profit.

    The rate is the order's summed discount over its summed gross revenue (fact
    rows, repeats included); 'Low' below the first edge or when the rate is
    NULL, 'Medium' below the second, else 'High'.
    """
    low, high = Decimal(edges[0]), Decimal(edges[1])
    per_order = fact.groupBy("order_id").agg(
        F.sum("discount_amount").alias("_d"),
        F.sum("gross_revenue").alias("revenue"),
        F.sum("quantity").alias("quantity"),
        F.sum("net_profit").alias("net_profit"),
    )
    bucket = discount_bucket(F.col("_d"), F.col("revenue"), low, high)
    return per_order.withColumn("discount_bucket", bucket).drop("_d")


def discount_buckets(fact: DataFrame, edges=("0.1", "0.3")) -> DataFrame:
    """Order volume and revenue of low, medium and high discount orders."""
    o = order_discount_buckets(fact, edges)
    return (
        o.groupBy("discount_bucket")
        .agg(
            round2(F.avg("quantity")).alias("avg_quantity"),
            F.sum("revenue").cast("decimal(30,2)").alias("total_revenue"),
            round2(F.avg("revenue")).alias("avg_revenue_per_order"),
        )
        .orderBy("discount_bucket")
    )


def segment_profitability(fact: DataFrame) -> DataFrame:
    """Each segment labelled Profitable, Breakeven or Unprofitable by net profit."""
    g = fact.groupBy("segment").agg(F.sum("net_profit").alias("_s"))
    tier = (
        F.when(F.col("_s") > 0, "Profitable").when(F.col("_s") == 0, "Breakeven").otherwise("Unprofitable")
    )
    return g.select(
        "segment", tier.alias("profitability_tier"), round2(F.col("_s")).alias("profit_per_segment")
    ).orderBy(F.col("profit_per_segment").asc_nulls_last(), "segment")


def loss_making_products(fact: DataFrame) -> DataFrame:
    """Product names whose summed gross profit is zero or negative, biggest loss first.

    Names can be as many as products, so the rank is distributed.
    """
    g = fact.groupBy("product_name").agg(exact_gross_profit().alias("_s")).filter(F.col("_s") <= 0)
    g = rank_by(g, "_s", "rank", descending=False, nulls_first=False)
    tier = F.when(F.col("_s") == 0, "Breakeven").otherwise("Unprofitable")
    return g.select(
        "product_name",
        tier.alias("profitability_tier"),
        round2(F.col("_s")).alias("product_profit"),
        "rank",
    ).orderBy("rank", "product_name")


def leakage_by_tenure(fact: DataFrame, wrap_years: bool = True) -> DataFrame:
    """Leakage by customer age at order time in whole months, taken modulo 12
    unless ``wrap_years`` is False; orders placed before signup are left out."""
    months = whole_months("order_date", "signup_date")
    if wrap_years:
        months = F.pmod(months, F.lit(12))
    return (
        fact.filter(F.col("order_date") >= F.col("signup_date"))
        .withColumn("months_since_signup", months.cast("int"))
        .groupBy("months_since_signup")
        .agg(
            F.count_distinct("order_id").cast("bigint").alias("orders"),
            round2(leakage_rate()).alias("leakage_rate"),
            round2(F.sum("total_leakage")).alias("total_leakage"),
        )
        .orderBy("months_since_signup")
    )


def order_leakage(fact: DataFrame) -> DataFrame:
    """Leakage per order: the sum over its fact rows, NULL if all are NULL."""
    return fact.groupBy("order_id").agg(F.sum("total_leakage").alias("order_leakage"))


# Order leakages are compared at this many decimals, so that orders whose
# exact leakage is equal tie even when floating-point residue of the spread
# costs differs in the last bits.
_TIE_DECIMALS = 6


# Orders that one task numbers within a leakage value that many orders share.
_TIED_ORDERS = 100_000


@dataclass(frozen=True)
class Pareto:
    """Result of :func:`pareto_orders`.

    ``orders``: the kept orders with their leakage, running share and number;
    ``values``: the kept distinct leakage values with their order count and
    summed leakage; ``n_orders`` and ``all_leakage``: totals over all orders.
    """

    orders: DataFrame
    values: DataFrame
    n_orders: int
    all_leakage: float | None


def pareto_orders(fact: DataFrame, threshold: float = 80.0) -> Pareto:
    """The orders that, taken by descending leakage, hold up to ``threshold``
    percent of all leakage.

    The running share of an order is the leakage of every order with at least
    its leakage, so ties pass or fail together, and the share is compared after
    rounding to two places.  Leakages equal to six decimals tie, and tied
    orders are numbered by ascending order id.
    Everything is distributed: the running sum is taken over distinct leakage
    values in quantile ranges, and numbering inside a tie is split into equal
    ranges of order ids, each numbered by its own task.
    """
    orders = stable(
        order_leakage(fact).withColumn("_key", F.round("order_leakage", _TIE_DECIMALS))
    )
    values = stable(
        orders.groupBy("_key").agg(
            F.count(F.lit(1)).alias("cnt"),
            F.sum("order_leakage").alias("amount"),
        )
    )
    totals = values.agg(
        F.sum("cnt").alias("n_orders"),
        F.sum("amount").alias("all_leakage"),
    ).first()
    n_orders = int(totals["n_orders"] or 0)
    all_leakage = None if totals["all_leakage"] is None else float(totals["all_leakage"])
    offs = value_offsets(values, "_key", ["cnt", "amount"], descending=True, nulls_first=True)
    denom = F.lit(all_leakage if all_leakage else None).cast("double")
    offs = offs.withColumn("running_leakage_pct", F.lit(100.0) * F.col("through_amount") / denom)
    kept = offs.filter(F.round(F.col("running_leakage_pct"), 2) <= F.lit(threshold))
    keep = kept.select("_key", "before_cnt", "running_leakage_pct")
    cuts = range_cuts(orders, "order_id", min(MAX_RANGES, n_orders // _TIED_ORDERS + 1))
    top = with_range(orders.join(keep, "_key"), "order_id", cuts, "_h")
    sub = top.groupBy("_key", "_h").agg(F.count(F.lit(1)).alias("_c"))
    ahead = Window.partitionBy("_key").orderBy("_h").rowsBetween(Window.unboundedPreceding, -1)
    sub = sub.withColumn("_sub_before", F.coalesce(F.sum("_c").over(ahead), F.lit(0))).drop("_c")
    tie = Window.partitionBy("_key", "_h").orderBy("order_id")
    numbered = top.join(sub, ["_key", "_h"]).withColumn(
        "order_rank",
        (F.col("before_cnt") + F.col("_sub_before") + F.row_number().over(tie)).cast("bigint"),
    )
    result = numbered.select(
        "order_id",
        "order_leakage",
        "running_leakage_pct",
        "order_rank",
        (F.lit(100.0) * F.col("order_rank") / F.lit(max(n_orders, 1))).alias("pct_of_orders"),
    )
    return Pareto(result, kept.select("cnt", "amount"), n_orders, all_leakage)


def leakage_pareto(fact: DataFrame, threshold: float = 80.0, pareto: Pareto | None = None) -> DataFrame:
    """Orders with the largest leakage that together hold up to ``threshold``
    percent of all leakage, by descending leakage.  The result may be empty.
    ``pareto`` is :func:`pareto_orders` of the fact, where it is already known."""
    return (pareto or pareto_orders(fact, threshold)).orders.select(
        "order_id",
        round2(F.col("order_leakage")).alias("total_leakage"),
        round2(F.col("running_leakage_pct")).alias("running_leakage_pct"),
        "order_rank",
        round2(F.col("pct_of_orders")).alias("pct_of_orders"),
    ).orderBy("order_rank")
