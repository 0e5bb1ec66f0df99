"""Forecasts, risks, cohorts, discounts and root causes, worked out by hand.  All rows are invented for the tests."""

from datetime import date, timedelta
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

import frames
from golden import golden_sources
from marginscope import jobs
from marginscope.operators.cleaning import clean_all
from marginscope.operators.facts import flat_fact
from marginscope.plans.customers import cohort_retention, discount_lift
from marginscope.plans.drilldown import refund_root_causes
from marginscope.plans.outlook import refund_forecast, refund_risk

ORDERS = "order_id long, order_date date, gross_revenue decimal(12,2)"
REFUNDS = "order_id long, product_id long, refund_date date, refund_amount decimal(10,2)"


def test_forecast_grows_recent_months_as_older_ones_grew(spark):
    orders = spark.createDataFrame(
        [(1, date(2024, 1, 5), D(1000)), (2, date(2024, 2, 5), D(500)), (3, date(2024, 3, 5), D(400)),
         (4, date(2024, 4, 1), D(999)), (5, None, D(999)), (6, date(2024, 3, 9), None)], ORDERS)
    refunds = spark.createDataFrame(
        [(1, 1, date(2024, 1, 9), D(10)), (1, 1, date(2024, 2, 1), D(20)), (1, 1, date(2024, 3, 1), D(15)),
         (2, 1, date(2024, 1, 1), D(10)),  # before its order: no delay
         (2, 1, date(2024, 3, 31), D(10)), (3, 1, date(2024, 3, 7), D(8)), (3, 1, None, D(99)),
         (3, 1, date(2024, 4, 1), D(99)), (7, 1, date(2024, 3, 7), D(99))], REFUNDS)
    rows = refund_forecast(orders, refunds, date(2024, 3, 31)).orderBy("order_month").collect()
    assert [(r.age, r.gross_revenue, r.refunds_so_far) for r in rows] == [(2, 1000, 45), (1, 500, 20), (0, 400, 8)]
    # from age 0 to 1 refunds grew from 10 + 10 to 30 + 20, and from 1 to 2 from 30 to 45
    assert [r.expected_refunds for r in rows] == pytest.approx([45, 20 * 1.5, 8 * 2.5 * 1.5])
    assert rows[2].expected_rate == pytest.approx(7.5)


def test_forecast_without_refunds_expects_none(spark):
    orders = spark.createDataFrame([(1, date(2024, 1, 5), D(0)), (2, date(2024, 3, 5), D(5))], ORDERS)
    rows = refund_forecast(orders, spark.createDataFrame([], REFUNDS)).orderBy("order_month").collect()
    assert [(r.age, r.expected_refunds, r.expected_rate) for r in rows] == [(11, 0, None), (9, 0, 0)]


def _lines(spark, rows):
    columns = ("order_item_id long, order_id long, product_id long, customer_id long, order_date date, category string, "
               "subcategory string, channel string, segment string, region string, campaign_name string, quantity int, "
               "gross_revenue decimal(20,2), discount_amount decimal(10,2), gross_profit double, net_profit double, total_leakage double")
    names = [c.split()[0] for c in columns.split(", ")]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], columns)


def test_risk_learns_which_lines_come_back(spark):
    start = date(2024, 1, 1)
    rows = [
        dict(order_item_id=i, order_id=i, product_id=1, order_date=start + timedelta(days=i % 300), discount_amount=D(0),
             gross_revenue=D(10), category="Clothing" if i % 2 else "Books")
        for i in range(1200)
    ] + [dict(order_item_id=5000, order_id=5000, product_id=1, order_date=date(2024, 10, 5)),
         dict(order_item_id=5001, order_id=5001, product_id=1)]
    back = [(i, 1, start + timedelta(days=i % 300 + 5), D(1)) for i in range(1200) if i % 10 == 1]
    lines = _lines(spark, rows)
    early = [r for r in back if r[2] < date(2024, 10, 1)]
    risks = refund_risk(lines, spark.createDataFrame(back, REFUNDS)).collect()
    found = {r.order_item_id: r for r in risks}
    assert set(found) == {r["order_item_id"] for r in rows if r.get("order_date", start) >= date(2024, 10, 1)}
    assert found[281].risk == pytest.approx(0.2, abs=0.03) and found[280].risk < 0.02 and 0 < found[5000].risk < 1
    assert found[281].refunded and not found[280].refunded
    # refunds from the split on change what is reported as refunded, and no risk
    without = {r.order_item_id: r for r in refund_risk(lines, spark.createDataFrame(early, REFUNDS)).collect()}
    assert {k: r.risk for k, r in without.items()} == {k: r.risk for k, r in found.items()}
    assert not without[281].refunded


def test_risk_without_anything_to_learn_from(spark):
    lines = _lines(spark, [dict(order_item_id=1, order_id=1, product_id=1, order_date=date(2024, 12, 1))])
    assert [tuple(r) for r in refund_risk(lines, spark.createDataFrame([], REFUNDS)).collect()] == [(1, False, pytest.approx(0.5))]


def test_risk_tells_refunded_lines_apart(spark):
    """On held-out lines, refunded ones rank above others in most pairs, and the mean risk is near the share refunded."""
    risks = jobs.refund_risk(spark, frames.data_dir("sf0.1")).toPandas()
    back = risks.refunded.to_numpy()
    ranks, n = risks.risk.rank(), back.sum()
    assert (ranks[back].sum() - n * (n + 1) / 2) / (n * (len(back) - n)) > 0.6
    assert risks.risk.mean() == pytest.approx(back.mean(), rel=0.25)


def test_cohorts_have_every_month(spark):
    sold = dict(gross_revenue=D(100), total_leakage=10.0, net_profit=5.0, segment="New")
    fact = _lines(spark, [
        sold | dict(customer_id=1, order_date=date(2024, 1, 31)), sold | dict(customer_id=2, order_date=date(2024, 1, 1)),
        sold | dict(customer_id=1, order_date=date(2024, 3, 1), total_leakage=30.0), sold | dict(customer_id=1, order_date=date(2024, 3, 2)),
        dict(customer_id=3, order_date=date(2024, 4, 1), gross_revenue=D(0)), sold | dict(customer_id=4),
    ])
    rows = [tuple(r) for r in cohort_retention(fact).orderBy("cohort_month", "months_later").collect()]
    january = date(2024, 1, 1)
    assert rows == [
        (january, "New", 0, 2, 2, 100, 10, 10), (january, "New", 1, 2, 0, 0, None, 10), (january, "New", 2, 2, 1, 50, 20, 20),
        (january, "New", 3, 2, 0, 0, None, 20), (date(2024, 4, 1), None, 0, 1, 1, 100, None, 0),
    ]


def test_discounts_are_compared_within_product_and_month(spark):
    line = dict(product_id=1, order_date=date(2024, 1, 5), quantity=1, gross_revenue=D(100), discount_amount=D(0), gross_profit=40.0,
                campaign_name="No Campaign")
    sale = line | dict(campaign_name="Sale", discount_amount=D(10), quantity=4, gross_profit=30.0)
    fact = _lines(spark, [
        line, line | dict(quantity=2, gross_profit=60.0), line | dict(order_date=date(2023, 1, 5), quantity=50),
        sale, sale, sale | dict(product_id=2), sale | dict(order_date=None), line | dict(order_date=None),
        sale | dict(discount_amount=D("9.99"), product_id=2), sale | dict(discount_amount=D(30)), sale | dict(quantity=None),
    ])
    rows = {r.discount_bucket: tuple(r)[2:] for r in discount_lift(fact).collect()}
    assert rows == {"Medium": (4, 2, 8, 3, 60, 100), "Low": (1, 0, None, None, None, None), "High": (1, 1, 4, 1.5, 30, 50)}


def test_root_causes_of_the_golden_shop(spark):
    rows = refund_root_causes(flat_fact(clean_all(golden_sources(spark)))).collect()
    # refunds of 45 are spread 100 : 80, and the refunded line repeats for its two refunds
    value = {(r.slice_type, r.slice_value, r.refund_reason): (r.refund_value, r.value_pct) for r in rows}
    assert value == {
        ("channel", "Mobile", "Damaged"): pytest.approx((25, 50)), ("channel", "Mobile", "Not As Described"): pytest.approx((25, 50)),
        ("channel", "Mobile", None): pytest.approx((20, 100)),
        ("subcategory", "C", "Damaged"): pytest.approx((25, 50)), ("subcategory", "C", "Not As Described"): pytest.approx((25, 50)),
        ("subcategory", "A", None): pytest.approx((20, 100)),
    }


def test_both_kinds_of_slices_cover_all_refunds(spark):
    fact = jobs.fact_of(spark, frames.data_dir("odd"))
    sums = [r.v for r in refund_root_causes(fact).groupBy("slice_type").agg(F.sum("refund_value").alias("v")).collect()]
    whole = fact.filter("allocated_refund > 0").agg(F.sum("allocated_refund")).first()[0]
    assert sums == pytest.approx([whole] * 2)
