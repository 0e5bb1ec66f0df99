"""Dashboard reports: the revenue waterfall, profit by discount bucket, refund
value shares, Pareto summary, recovery estimates, cohorts and dense ranks.

These results are described in prose by the analysis they come from; the
definitions below are ours and are stated in each docstring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginscope.functions.expressions import pct, round2
from marginscope.operators.ranking import stable
from marginscope.plans.analysis import order_discount_buckets, Pareto, pareto_orders
from marginscope.plans.common import leakage_rate, rank_groups
from marginscope.plans.drilldown import _slice

WATERFALL_STEPS = ["gross_revenue", "discounts", "shipping", "payment_fees", "refunds", "revenue_kept"]


def revenue_waterfall(fact: DataFrame) -> DataFrame:
    """Gross revenue, each of the four losses, and the revenue kept, with their
    shares of gross revenue and (for the losses) of total leakage.  Six rows."""
    sums = fact.agg(
        F.sum("gross_revenue").cast("double").alias("gross_revenue"),
        F.sum("discount_amount").cast("double").alias("discounts"),
        F.sum("allocated_shipping_cost").alias("shipping"),
        F.sum("allocated_payment_fee").alias("payment_fees"),
        F.sum("allocated_refund").alias("refunds"),
    )
    losses = ["discounts", "shipping", "payment_fees", "refunds"]
    loss_total = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in losses), F.lit(0.0))
    kept = F.col("gross_revenue") - loss_total
    steps = F.array(
        *[
            F.struct(
                F.lit(i).alias("i"),
                F.lit(name).alias("step"),
                (kept if name == "revenue_kept" else F.col(name)).alias("amount"),
                F.lit(name in losses).alias("is_loss"),
            )
            for i, name in enumerate(WATERFALL_STEPS)
        ]
    )
    rows = sums.select(
        F.col("gross_revenue").alias("_g"), loss_total.alias("_l"), F.explode(steps).alias("s")
    )
    return rows.select(
        F.col("s.step").alias("step"),
        round2(F.col("s.amount")).alias("amount"),
        round2(pct(F.col("s.amount"), F.col("_g"))).alias("pct_of_gross"),
        round2(F.when(F.col("s.is_loss"), pct(F.col("s.amount"), F.col("_l")))).alias("pct_of_leakage"),
        F.col("s.i").alias("_i"),
    ).orderBy("_i").drop("_i")


def profit_by_discount_bucket(fact: DataFrame, edges=("0.1", "0.3")) -> DataFrame:
    """Distinct orders and summed net profit of each discount bucket."""
    o = order_discount_buckets(fact, edges)
    return (
        o.groupBy("discount_bucket")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("orders"),
            round2(F.sum("net_profit")).alias("net_profit"),
        )
        .orderBy("discount_bucket")
    )


def refund_value_share(
    fact: DataFrame,
    by: str = "refund_reason",
    category: str = "Clothing",
    subcategory: str | None = "C",
    channel: str | None = None,
) -> DataFrame:
    """Share of refund *value* (not row count) by ``by`` within a category and,
    unless they are None, a subcategory and a channel, over rows that carry a refund."""
    labels = {"category": category, "subcategory": subcategory, "channel": channel}
    labels = {k: v for k, v in labels.items() if v is not None}
    s = _slice(fact, **labels).filter(F.col("allocated_refund") > 0)
    g = s.groupBy(by).agg(F.sum("allocated_refund").alias("_v"))
    share = pct(F.col("_v"), F.sum("_v").over(Window.partitionBy()))
    return g.select(
        by, round2(F.col("_v")).alias("refund_value"), round2(share).alias("value_pct")
    ).orderBy(F.col("refund_value").desc(), F.col(by).asc_nulls_first())


def pareto_summary(fact: DataFrame, threshold: float = 80.0, pareto: Pareto | None = None) -> DataFrame:
    """One row: how many orders hold up to ``threshold`` percent of leakage, their
    share of all orders, their leakage and its share of all leakage."""
    p = pareto or pareto_orders(fact, threshold)
    n = F.lit(p.n_orders).cast("double")
    all_leakage = F.lit(p.all_leakage).cast("double")
    agg = p.values.agg(
        F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("top_orders"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("top_leakage"),
    )
    return agg.select(
        "top_orders",
        round2(pct(F.col("top_orders"), n)).alias("pct_of_orders"),
        round2(F.col("top_leakage")).alias("top_leakage"),
        round2(pct(F.col("top_leakage"), all_leakage)).alias("pct_of_leakage"),
    )


# Recovery assumed for each corrective action, as a fraction of its base.
RECOVERY_FACTORS = {
    "fix_descriptions": 0.5,
    "discount_governance": 0.25,
    "new_customer_onboarding": 0.015,
    "top_orders": 0.1,
}


def recovery_estimates(
    fact: DataFrame, factors: dict[str, float] | None = None, pareto: Pareto | None = None
) -> DataFrame:
    """Estimated recovery of four corrective actions and the leakage rate left.

    - fix_descriptions: 'Not As Described' refunds in Clothing/C and in
      Mobile/Electronics;
    - discount_governance: all discounts;
    - new_customer_onboarding: gross revenue of the 'New' segment;
    - top_orders: the leakage of the Pareto orders.
    The total simply adds the four recoveries although the bases overlap.

    Without ``pareto``, the fact is first summed up by order, so that it is built once for
    the bases and the Pareto orders.
    """
    f = dict(RECOVERY_FACTORS, **(factors or {}))
    described = (F.col("refund_reason") == "Not As Described") & (F.col("allocated_refund") > 0)
    slices = ((F.col("category") == "Clothing") & (F.col("subcategory") == "C")) | (
        (F.col("channel") == "Mobile") & (F.col("category") == "Electronics")
    )
    amounts = {
        "fix_descriptions": F.when(described & slices, F.col("allocated_refund")),
        "discount_governance": F.col("discount_amount"),
        "new_customer_onboarding": F.when(F.col("segment") == "New", F.col("gross_revenue")),
        "total_leakage": F.col("total_leakage"),
        "gross_revenue": F.col("gross_revenue"),
    }
    narrow = fact.select("order_id", *[c.alias(name) for name, c in amounts.items()])
    if pareto is None:
        narrow = stable(narrow.groupBy("order_id").agg(*[F.sum(name).alias(name) for name in amounts]))
        pareto = pareto_orders(narrow)
    bases = narrow.agg(
        F.sum("fix_descriptions").alias("fix_descriptions"),
        F.sum("discount_governance").cast("double").alias("discount_governance"),
        F.sum("new_customer_onboarding").cast("double").alias("new_customer_onboarding"),
        F.sum("total_leakage").alias("_leakage"),
        F.sum("gross_revenue").alias("_gross"),
    )
    top_leakage = pareto.values.agg(F.sum("amount")).first()[0]
    b = bases.withColumn("top_orders", F.lit(top_leakage).cast("double"))
    actions = list(RECOVERY_FACTORS)
    recoveries = [F.coalesce(F.col(a), F.lit(0.0)) * F.lit(f[a]) for a in actions]
    total_recovery = sum(recoveries[1:], recoveries[0])
    rows = [
        F.struct(
            F.lit(i).alias("i"),
            F.lit(a).alias("action"),
            F.col(a).alias("base"),
            F.lit(f[a]).cast("double").alias("factor"),
            (F.col(a) * F.lit(f[a])).alias("recovery"),
            F.lit(None).cast("double").alias("new_leakage_rate"),
        )
        for i, a in enumerate(actions)
    ]
    rows.append(
        F.struct(
            F.lit(len(actions)).alias("i"),
            F.lit("total").alias("action"),
            F.col("_leakage").alias("base"),
            F.lit(None).cast("double").alias("factor"),
            total_recovery.alias("recovery"),
            pct(F.col("_leakage") - total_recovery, F.col("_gross")).alias("new_leakage_rate"),
        )
    )
    out = b.select(F.explode(F.array(*rows)).alias("r"))
    return out.select(
        F.col("r.action").alias("action"),
        round2(F.col("r.base")).alias("base"),
        F.col("r.factor").alias("factor"),
        round2(F.col("r.recovery")).alias("recovery"),
        round2(F.col("r.new_leakage_rate")).alias("new_leakage_rate"),
        F.col("r.i").alias("_i"),
    ).orderBy("_i").drop("_i")


def leakage_by_cohort(fact: DataFrame) -> DataFrame:
    """Leakage by customer signup month; orders placed before signup included."""
    return (
        fact.withColumn("cohort_month", F.trunc("signup_date", "month"))
        .groupBy("cohort_month")
        .agg(
            F.count_distinct("order_id").cast("bigint").alias("orders"),
            round2(leakage_rate()).alias("leakage_rate"),
            round2(F.sum("total_leakage")).alias("total_leakage"),
        )
        .orderBy(F.col("cohort_month").asc_nulls_first())
    )


def leakage_dense_rank(fact: DataFrame, by: str = "channel") -> DataFrame:
    """Gap-free ranking of a label by leakage amount, largest first (NULL sum first)."""
    g = fact.groupBy(by).agg(F.sum("total_leakage").alias("_s"))
    g = rank_groups(g, "_s", "dense_rank", dense=True)
    return g.select(by, round2(F.col("_s")).alias("total_leakage"), "dense_rank").orderBy(
        "dense_rank", by
    )


def leakage_rate_by_dimension(
    fact: DataFrame, dimensions: tuple[str, ...] = ("channel", "region", "segment")
) -> DataFrame:
    """Leakage amount and rate by each of several labels in one table, ranked by
    rate within each label."""
    # one pass over the fact; its few combinations of labels are then counted by each
    sums = fact.groupBy(*dimensions).agg(
        F.sum("total_leakage").alias("total_leakage"), F.sum("gross_revenue").alias("gross_revenue")
    )
    labels = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dimensions]))
    allp = sums.select(labels.alias("label"), "total_leakage", "gross_revenue").groupBy("label.dimension", "label.value").agg(
        F.sum("total_leakage").alias("_s"), leakage_rate().alias("_r")
    )
    allp = rank_groups(allp, "_r", "rate_rank", partition=["dimension"])
    return allp.select(
        "dimension",
        "value",
        round2(F.col("_s")).alias("total_leakage"),
        round2(F.col("_r")).alias("leakage_rate"),
        "rate_rank",
    ).orderBy("dimension", "rate_rank", "value")


def refund_matrix(
    fact: DataFrame, segments: tuple[str, ...] = ("New", "Returning", "VIP", "Loyal-Member")
) -> DataFrame:
    """Refund value by category (rows) and segment (columns).

    Other segments are summed as ``Other`` and rows without one as ``No Segment``, so
    a row's columns add up to all refund value of its category."""
    segment = F.when(F.col("segment").isin(*segments), F.col("segment")).otherwise(
        F.when(F.col("segment").isNull(), "No Segment").otherwise("Other")
    )
    return (
        fact.withColumn("_segment", segment)
        .groupBy("category")
        .pivot("_segment", [*segments, "Other", "No Segment"])
        .agg(round2(F.sum("allocated_refund")))
        .orderBy(F.col("category").asc_nulls_first())
    )


def refund_reason_matrix(fact: DataFrame) -> DataFrame:
    """Refund value by product category and refund reason, over rows that carry
    a refund, with each reason's share of its category's refund value.

    The table is kept long, one row per (category, reason), rather than
    pivoted: reasons come from the data, so a pivot's columns would too.  The
    share is a window over the aggregated pairs, which stay few however large
    the fact grows.
    """
    g = (
        fact.filter(F.col("allocated_refund") > 0)
        .groupBy("category", "refund_reason")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("refund_count"),
            F.sum("allocated_refund").alias("_v"),
        )
    )
    share = pct(F.col("_v"), F.sum("_v").over(Window.partitionBy("category")))
    return g.select(
        "category",
        "refund_reason",
        "refund_count",
        round2(F.col("_v")).alias("refund_value"),
        round2(share).alias("category_value_pct"),
    ).orderBy(
        F.col("category").asc_nulls_first(),
        F.col("refund_value").desc(),
        F.col("refund_reason").asc_nulls_first(),
    )
