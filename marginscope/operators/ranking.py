"""Ranks and running sums over large inputs without a single-partition window.

A window with no PARTITION BY moves every row into one task.  That is harmless
over a handful of channels but not over every order or every product name.
Here the rows are first reduced to one row per distinct sort value with its
count and measure sums (a partial aggregation, so a value shared by a third of
all rows costs no more than any other).  The distinct values are then cut into
ranges at approximate quantiles that are computed once and frozen as literals;
each range is ordered in its own task, and the totals of the ranges before it,
a table of at most a few thousand rows, are added back as offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Distinct values that one task orders; the per-range offset table has a row for each
# range, so at most MAX_RANGES rows.
VALUES_PER_RANGE = 50_000
MAX_RANGES = 10_000


def stable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's checkpoint folder and cut its lineage.

    Used where a plan is read twice (once to size the ranges, once to rank), so
    both reads see the same rows even if executors are lost in between.  Needs
    ``spark.checkpoint.dir``, a folder that all executors share.
    """
    if df.sparkSession.sparkContext.getCheckpointDir() is None:
        raise RuntimeError("set spark.checkpoint.dir (a folder shared by all executors)")
    return df.checkpoint(eager=True)


def range_cuts(df: DataFrame, value_col: str, ranges: int) -> list[float]:
    """Bounds that cut the rows into about ``ranges`` equal ranges of ``value_col``,
    from minus to plus infinity; a few values may give fewer ranges."""
    probs = [i / ranges for i in range(1, ranges)]
    known = df.select(F.col(value_col).cast("double").alias("v")).filter("v is not null")
    cuts = known.approxQuantile("v", probs, 1.0 / (4 * ranges)) if probs else []
    return [float("-inf"), *sorted(set(cuts)), float("inf")]


def with_range(df: DataFrame, value_col: str, cuts: list[float], name: str) -> DataFrame:
    """Add the number of the range of :func:`range_cuts` that a row's (non-null)
    value is in."""
    if len(cuts) < 3:
        return df.withColumn(name, F.lit(0.0))
    placed = df.withColumn("_as_double", F.col(value_col).cast("double"))
    return Bucketizer(splits=cuts, inputCol="_as_double", outputCol=name).transform(placed).drop("_as_double")


def _sort_key(value: Column, descending: bool) -> Column:
    v = value.cast("double")
    return -v if descending else v


def value_offsets(
    values: DataFrame,
    value_col: str,
    measures: Sequence[str],
    descending: bool = False,
    nulls_first: bool = False,
    ranges: int | None = None,
) -> DataFrame:
    """For a table with one row per distinct ``value_col``, add for every measure
    ``before_<m>``: its sum over all values strictly ahead in the order, and
    ``through_<m>``: the same including the row itself.

    NULL forms its own range placed first or last.  ``values`` should be stable
    (see :func:`stable`), because it is read once to size the ranges.
    """
    key = _sort_key(F.col(value_col), descending)
    keyed = values.withColumn("_k", key)
    splits = range_cuts(keyed, "_k", ranges or min(MAX_RANGES, values.count() // VALUES_PER_RANGE + 1))
    null_range = -1.0 if nulls_first else float(len(splits))
    bucketed = (
        with_range(keyed.fillna({"_k": 0.0}).withColumn("_null", F.col(value_col).isNull()), "_k", splits, "_b")
        .withColumn("_b", F.when(F.col("_null"), F.lit(null_range)).otherwise(F.col("_b")))
        .withColumn("_k", F.when(~F.col("_null"), F.col("_k")))
    )
    range_sums = bucketed.groupBy("_b").agg(*[F.sum(m).alias(f"_r_{m}") for m in measures])
    ahead = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = range_sums.select(
        "_b", *[F.coalesce(F.sum(f"_r_{m}").over(ahead), F.lit(0)).alias(f"_o_{m}") for m in measures]
    )
    within = Window.partitionBy("_b").orderBy("_k").rowsBetween(Window.unboundedPreceding, 0)
    ranked = bucketed.join(F.broadcast(offsets), "_b").select(
        *values.columns,
        *[(F.col(f"_o_{m}") + F.sum(m).over(within)).alias(f"through_{m}") for m in measures],
    )
    return ranked.withColumns(
        {f"before_{m}": F.col(f"through_{m}") - F.col(m) for m in measures}
    )


def rank_by(
    df: DataFrame,
    value_col: str,
    name: str = "rank",
    descending: bool = False,
    nulls_first: bool = False,
    dense: bool = False,
    ranges: int | None = None,
) -> DataFrame:
    """Add ``name``: the rank of each row by ``value_col`` (ties share a rank and
    the next rank skips, or with ``dense`` does not), distributed as described
    in the module docstring.  Equal to ``rank()``/``dense_rank()`` over a global
    window with the same ordering.  ``df`` is computed once: summed again in another
    order, a value could differ in its last digit and lose its rank."""
    df = stable(df)
    values = stable(
        df.groupBy(value_col).agg(F.count(F.lit(1)).alias("_n")).withColumn("_d", F.lit(1))
    )
    off = value_offsets(values, value_col, ["_n", "_d"], descending, nulls_first, ranges)
    measure = "before__d" if dense else "before__n"
    ranks = off.select(
        F.col(value_col).alias("_ranked_value"), (F.col(measure) + 1).cast("bigint").alias(name)
    )
    return df.join(ranks, F.col(value_col).eqNullSafe(F.col("_ranked_value"))).drop("_ranked_value")
