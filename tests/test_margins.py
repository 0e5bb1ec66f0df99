"""The cube, the margin bridge and customers, worked out by hand on the golden shop."""

import pytest
from pyspark.sql import functions as F

import frames
from golden import golden_sources
from marginscope import jobs
from marginscope.operators.cleaning import clean_all
from marginscope.operators.facts import flat_fact
from marginscope.plans.cube import LABELS, label_sums, leakage_cube
from marginscope.plans.margins import PARTS, customer_profitability, margin_bridge
from marginscope.plans.publish import SUMMED_REPORTS, report_builders


@pytest.fixture(scope="module")
def cleaned(spark):
    return clean_all(golden_sources(spark))


def test_cube_of_the_golden_shop(cleaned):
    rows = {tuple(r[:5]): r for r in leakage_cube(flat_fact(cleaned)).collect()}
    total = rows["", None, None, None, None]
    assert (total.orders, float(total.gross_revenue), total.leakage_rate) == (3, 450, pytest.approx(100 * 151.6 / 450))
    # order 100 has lines in both categories, and counts once on its channel
    assert rows["category", None, None, None, "Clothing"].orders == 2 and rows["category", None, None, None, "Electronics"].orders == 2
    assert rows["channel", "Mobile", None, None, None].orders == 1
    assert rows["channel,category", "Mobile", None, None, "Clothing"].total_leakage == pytest.approx(64)


def test_every_subset_adds_up_to_the_total(spark):
    sums = leakage_cube(jobs.fact_of(spark, frames.data_dir("odd"))).groupBy("grouped_by").agg(
        F.sum("gross_revenue").alias("gross"), F.sum("total_leakage").alias("leakage"), F.sum("orders").alias("orders")
    )
    rows = {r.grouped_by: r for r in sums.collect()}
    assert len(rows) == 2 ** len(LABELS)
    for name, r in rows.items():
        assert r.gross == rows[""].gross and r.leakage == pytest.approx(rows[""].leakage)
        assert r.orders >= rows[""].orders if "category" in name else r.orders == rows[""].orders


def test_reports_over_sums_equal_those_over_the_fact(spark):
    fact = jobs.fact_of(spark, frames.data_dir("odd")).persist()
    sums = label_sums(fact).persist()
    assert sums.count() < fact.count()
    for name in SUMMED_REPORTS:
        report = report_builders()[name]
        want, got = ([tuple(r) for r in report(rows).collect()] for rows in (fact, sums))
        assert want and frames.diff_rows(got, want) is None, name


def test_bridge_of_the_golden_shop(cleaned):
    first, third = margin_bridge(flat_fact(cleaned, fan_out=False)).orderBy("year", "quarter").collect()
    assert (first.orders, first.net_margin_pct, first.margin_change) == (2, pytest.approx(100 * (28 - 35.6 - 27) / 300), None)
    assert (third.orders_change, third.net_margin_pct) == (-1, pytest.approx(50))
    assert third.discount_change == pytest.approx(-100 * 50 / 300) and third.goods_change == pytest.approx(40 - 100 * 220 / 300)


def test_parts_explain_the_whole_change(spark):
    rows = margin_bridge(jobs.fact_of(spark, frames.data_dir("odd"), fan_out=False)).collect()
    changed = [r for r in rows if r.margin_change is not None]
    assert len(changed) >= 4
    for r in changed:
        assert r.margin_change == pytest.approx(-sum(r[f"{part}_change"] for part in PARTS), abs=1e-9)


def test_customers_of_the_golden_shop(cleaned):
    customers = cleaned.customers.union(cleaned.customers.limit(1).selectExpr("9L", "signup_date", "segment", "country"))
    rows = {r.customer_id: r for r in customer_profitability(flat_fact(cleaned, fan_out=False), customers).collect()}
    assert {k: r.orders for k, r in rows.items()} == {1: 1, 2: 1, 3: 1, 9: 0}
    assert rows[9].gross_revenue is rows[9].leakage_rate is rows[9].first_order is None
    assert rows[1].net_profit == pytest.approx(28 - 35.6) and rows[1].leakage_rate == pytest.approx(100 * 77.6 / 200)
