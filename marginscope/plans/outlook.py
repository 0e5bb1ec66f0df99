"""What is still to come: refunds of recent order months, and lines likely to be refunded."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginscope.functions.expressions import null_safe_true, pct, ratio
from marginscope.operators.ranking import stable


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def refund_forecast(orders: DataFrame, refunds: DataFrame, as_of: date = date(2024, 12, 31)) -> DataFrame:
    """Refunds so far and to be expected in the end, for each month of orders.

    ``orders`` are cleaned order headers and ``as_of`` is the last day of a month; later and
    undated orders and refunds are left out.  A refund counts for the month of its order.  The
    refunds of earlier months show how much the total grows from one month of age to the next
    (the chain ladder of insurance reserves), and a month's refunds so far are multiplied by the
    growth that it still has ahead of it.

    Orders and refunds are summed up by month before anything else, so the triangle of months
    and ages has a few thousand rows whatever the input.
    """
    placed = orders.filter(F.col("order_date") <= as_of).select(
        "order_id", "gross_revenue", F.trunc("order_date", "month").alias("order_month")
    )
    paid = refunds.filter(F.col("refund_date") <= as_of).select("order_id", "refund_date", "refund_amount")
    delay = F.greatest(_month_number(F.col("refund_date")) - _month_number(F.col("order_month")), F.lit(0))
    by_delay = placed.join(paid, "order_id").groupBy("order_month", delay.alias("k")).agg(F.sum("refund_amount").alias("_paid"))
    months = placed.groupBy("order_month").agg(F.coalesce(F.sum("gross_revenue"), F.lit(0)).cast("decimal(22,2)").alias("gross_revenue"))

    age = (_month_number(F.lit(as_of)) - _month_number(F.col("order_month"))).cast("int")
    by_age = Window.partitionBy("order_month").orderBy("k")
    same_age = Window.partitionBy("k")
    triangle = (
        months.withColumn("age", age)
        .withColumn("k", F.explode(F.sequence(F.lit(0), "age")))
        .join(by_delay, ["order_month", "k"], "left")
        .withColumn("_so_far", F.coalesce(F.sum("_paid").over(by_age), F.lit(0)).cast("decimal(20,2)"))
        .withColumn("_next", F.lead("_so_far").over(by_age))
    )
    grown = ratio(F.sum("_next").over(same_age), F.sum(F.when(F.col("_next").isNotNull(), F.col("_so_far"))).over(same_age))
    to_the_end = by_age.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # only the oldest month has every age, so its row of an age tells the growth from there on
    ahead = F.max_by("_ahead", "age").over(same_age)
    expected = F.col("_so_far").cast("double") * F.col("_growth")
    return (
        triangle.withColumn("_factor", F.coalesce(grown, F.lit(1.0)))
        .withColumn("_ahead", F.product("_factor").over(to_the_end))
        .withColumn("_growth", ahead)
        .filter("k = age")
        .select(
            "order_month", "age", "gross_revenue", F.col("_so_far").alias("refunds_so_far"),
            expected.alias("expected_refunds"), pct(expected, F.col("gross_revenue")).alias("expected_rate"),
        )
    )


# What is known of a line when it is ordered.  Pairs stand for effects that add up to more
# than their parts.
LABELS = ("category", "subcategory", "channel", "segment", "region")
PAIRS = (("category", "subcategory"), ("category", "channel"))


def _traits() -> dict[str, Column]:
    share = ratio(F.col("discount_amount"), F.col("gross_revenue"))
    depth = F.when(F.col("discount_amount") == 0, F.lit("none")).otherwise(F.floor(share * 10).cast("string"))
    return (
        {label: F.col(label) for label in LABELS}
        | {f"{a}_{b}": F.concat_ws("/", a, b) for a, b in PAIRS}
        | {"depth": depth}
    )


def refund_risk(
    fact: DataFrame, refunds: DataFrame, split: date = date(2024, 10, 1), settle_days: int = 60, regularisation: float = 1e-4
) -> DataFrame:
    """Probability that an order line gets refunded, for every line ordered from ``split`` on.

    ``fact`` has one row per line.  ``refunded`` tells whether a refund names the line's order
    and product.  A logistic regression learns from lines ordered at least ``settle_days``
    before ``split``, as the refunds of later ones were not all in by then, and only from refunds
    dated before ``split``.  Labels that are NULL or were never seen add nothing to a risk;
    with no line to learn from, each risk is 0.5.

    Lines are counted by their traits before the model sees them.  The table it learns from
    therefore grows with the number of different labels, not with the orders; it is put in one
    order, so that equal lines always give equal risks.
    """
    known = F.max(null_safe_true(F.col("refund_date") < split))
    named = refunds.groupBy("order_id", "product_id").agg(known.alias("_known"))
    traits = _traits()
    lines = fact.select("order_item_id", "order_id", "product_id", "order_date", *[c.alias(f"_{name}") for name, c in traits.items()]).join(
        named, ["order_id", "product_id"], "left"
    )
    columns = [f"_{name}" for name in traits]
    counted = (
        lines.filter(F.col("order_date") < split - timedelta(days=settle_days))
        .groupBy(*columns, F.coalesce("_known", F.lit(False)).cast("double").alias("label"))
        .agg(F.count("*").cast("double").alias("weight"))
    )
    # one line of each outcome without traits: the model always has both to learn from
    prior = fact.sparkSession.range(2).select(
        *[F.lit(None).cast("string").alias(c) for c in columns], F.col("id").cast("double").alias("label"), F.lit(1.0).alias("weight")
    )
    examples = stable(counted.union(prior).repartition(1).sortWithinPartitions(*columns, "label", "weight"))
    hasher = FeatureHasher(inputCols=columns, outputCol="features", numFeatures=1 << 14)
    model = LogisticRegression(weightCol="weight", regParam=regularisation).fit(hasher.transform(examples))
    scored = model.transform(hasher.transform(lines.filter(F.col("order_date") >= split)))
    return scored.select(
        "order_item_id", F.col("_known").isNotNull().alias("refunded"), vector_to_array("probability")[1].alias("risk")
    )
