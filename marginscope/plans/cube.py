"""One pre-aggregated table behind any dashboard filter on the fact's labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginscope.functions.expressions import pct

ORDER_LABELS = ("channel", "region", "segment")  # one value for each order
LABELS = (*ORDER_LABELS, "category")

# Summed columns, with the type of the sums.
MEASURES = {
    "gross_revenue": "decimal(30,2)",
    "discount_amount": "decimal(20,2)",
    "allocated_shipping_cost": "double",
    "allocated_payment_fee": "double",
    "allocated_refund": "double",
    "total_leakage": "double",
    "net_profit": "double",
}


def leakage_cube(fact: DataFrame) -> DataFrame:
    """Orders, revenue, losses and profit for every combination of channel, region, segment
    and category, alone or combined, with subtotals and the grand total.

    ``grouped_by`` names the labels a row is grouped by, in that order; the others are
    NULL.  A NULL label is a value of its own.  ``orders`` counts distinct orders: those with
    lines of several categories count once in each, and once where category is left out.

    The fact is read once and moved once, by order.  One line of each order is marked to
    count it without its category.  The lines then shrink to one row for each combination of
    all four labels, and only those few rows are added up in all 16 ways.
    """
    by_order = fact.select("order_id", *LABELS, *MEASURES).repartition("order_id")
    per_category = by_order.groupBy("order_id", *LABELS).agg(*[F.sum(m).alias(m) for m in MEASURES])
    first = F.row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1
    cells = (
        per_category.withColumn("_first", first)
        .groupBy(*LABELS)
        .agg(F.count("order_id").alias("_in_category"), F.count_if(F.col("_first") & F.col("order_id").isNotNull()).alias("_orders"),
             *[F.sum(m).alias(m) for m in MEASURES])
    )
    used = {label: F.grouping(label) == 0 for label in LABELS}
    combined = cells.cube(*LABELS).agg(
        F.concat_ws(",", *[F.when(test, F.lit(label)) for label, test in used.items()]).alias("grouped_by"),
        F.when(used["category"], F.sum("_in_category")).otherwise(F.sum("_orders")).alias("orders"),
        *[F.sum(m).cast(kind).alias(m) for m, kind in MEASURES.items()],
    )
    return combined.select(
        "grouped_by", *LABELS, F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"), *MEASURES,
        pct(F.col("total_leakage"), F.col("gross_revenue")).alias("leakage_rate"),
    )


def label_sums(fact: DataFrame) -> DataFrame:
    """The fact's measures summed by its labels and order month, under the fact's column names.

    Reports that only sum measures by these labels, or by month, quarter or year, give the
    same result over these few rows as over the fact.  Lines with different unknown measures
    are kept apart, so that a sum of two measures leaves out the same lines as before.
    """
    month = F.trunc("order_date", "month").alias("order_date")
    unknown = F.array(*[F.col(m).isNull() for m in MEASURES]).alias("_unknown")
    return fact.groupBy(*LABELS, month, unknown).agg(*[F.sum(m).alias(m) for m in MEASURES]).drop("_unknown")
