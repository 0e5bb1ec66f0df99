"""The distributed rank and running sum equal a global window, ties and NULLs included."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marginscope.operators.ranking import rank_by, stable, value_offsets


@pytest.fixture(scope="module")
def values(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(5000):
        r = rnd.random()
        if r < 0.05:
            v = None
        elif r < 0.4:
            v = 5.0  # one heavily repeated value
        else:
            v = float(rnd.randint(-300, 300)) / 4
        rows.append((i, v))
    return spark.createDataFrame(rows, "id long, v double")


@pytest.mark.parametrize("descending,nulls_first,dense", [
    (True, True, False), (False, False, False), (True, False, True), (False, True, True),
])
def test_rank_matches_global_window(values, descending, nulls_first, dense):
    order = F.col("v").desc() if descending else F.col("v").asc()
    if descending:
        order = F.col("v").desc_nulls_first() if nulls_first else F.col("v").desc_nulls_last()
    else:
        order = F.col("v").asc_nulls_first() if nulls_first else F.col("v").asc_nulls_last()
    fn = F.dense_rank() if dense else F.rank()
    want = {r.id: r.rk for r in values.withColumn("rk", fn.over(Window.orderBy(order))).collect()}
    got = rank_by(values, "v", "rk", descending=descending, nulls_first=nulls_first, dense=dense, ranges=16)
    assert {r.id: r.rk for r in got.collect()} == want


def test_running_sum_matches_range_frame(values):
    distinct = stable(values.groupBy("v").agg(F.count(F.lit(1)).alias("n"), F.sum("v").alias("s")))
    got = value_offsets(distinct, "v", ["n", "s"], descending=True, nulls_first=True, ranges=8)
    frame = Window.orderBy(F.col("v").desc_nulls_first()).rangeBetween(Window.unboundedPreceding, 0)
    want = {
        r.v: (r.n, r.s)
        for r in values.select(
            "v", F.count(F.lit(1)).over(frame).alias("n"), F.sum("v").over(frame).alias("s")
        ).distinct().collect()
    }
    for r in got.collect():
        n, s = want[r.v]
        assert r.through_n == n
        assert (r.through_s is None and s is None) or r.through_s == pytest.approx(s)


def test_rank_of_nothing_and_of_one_value(spark):
    none = spark.createDataFrame([], "id long, v double")
    assert rank_by(none, "v").collect() == []
    same = spark.createDataFrame([(1, 2.5), (2, 2.5), (3, None)], "id long, v double")
    assert {r.id: r["rank"] for r in rank_by(same, "v").collect()} == {1: 1, 2: 1, 3: 3}


def test_rank_keeps_rows_whose_value_changes_when_computed_again(spark):
    unsteady = spark.range(40).select("id", F.rand().alias("v"))
    assert rank_by(unsteady, "v").count() == 40
