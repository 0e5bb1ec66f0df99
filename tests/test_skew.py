"""A product on a third of all lines and a customer with a third of all orders:
with broadcasts off, adaptive execution splits the hot partitions and the
results equal those of the unskewed plan."""

from datetime import date, timedelta
from decimal import Decimal as D

import pytest

from marginscope.operators.cleaning import clean_all
from marginscope.operators.facts import flat_fact
from marginscope.plans import analysis
from marginscope.schemas import schema_of


def skewed_shop(spark):
    # Invented shop: product 1 is on every third line, customer 1 places every third order.
    n_orders = 3000
    customers = [(c, date(2020, 1, 1), "New", "UK") for c in range(1, 101)]
    products = [(p, f"p{p}", "Books", "A", D("1.00")) for p in range(1, 201)]
    orders, items = [], []
    for o in range(1, n_orders + 1):
        cust = 1 if o % 3 == 0 else 2 + o % 99
        orders.append((o, cust, date(2024, 1, 1) + timedelta(days=o % 300), "Europe", "Web",
                       D(20), D(0), D(20), D(3), D("0.50")))
        for k in range(2):
            line = o * 2 + k
            prod = 1 if line % 3 == 0 else 2 + line % 199
            items.append((line, o, prod, 1, D(10), D(0), D(10)))
    rows = {"customers": customers, "products": products, "orders": orders, "order_items": items,
            "discounts": [], "refunds": []}
    return clean_all({t: spark.createDataFrame(r, schema_of(t)) for t, r in rows.items()})


@pytest.fixture()
def skewed(spark):
    return skewed_shop(spark)


def test_hot_keys_are_split_and_results_unchanged(spark, skewed):
    baseline = sorted(map(tuple, analysis.leakage_by_segment(flat_fact(skewed)).collect()))
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    }
    old = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        fact = flat_fact(skewed)
        fact.collect()
        plan = fact._jdf.queryExecution().executedPlan().toString()
        assert "isFinalPlan=true" in plan
        assert "SortMergeJoin" in plan
        final = plan.split("== Initial Plan ==")[0]
        # Both hot keys are split: the customer join and the product join.
        assert final.count("SortMergeJoin(skew=true)") >= 2
        assert sorted(map(tuple, analysis.leakage_by_segment(fact).collect())) == baseline
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
