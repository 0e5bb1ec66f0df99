"""Hand-computed results on the golden shop."""

from datetime import date
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from golden import golden_sources
from marginscope.operators.cleaning import clean_all
from marginscope.operators.facts import flat_fact
from marginscope.operators import quality
from marginscope.operators.mart import dim_customers, dim_dates, dim_products, fact_order_items, fact_orders
from marginscope.plans import analysis, drilldown, reports
from marginscope.sources.io import preview


@pytest.fixture(scope="module")
def cleaned(spark):
    return clean_all(golden_sources(spark))


@pytest.fixture(scope="module")
def fact(cleaned):
    return flat_fact(cleaned).cache()


def test_labels(cleaned):
    assert [r.product_name for r in cleaned.products.orderBy("product_id").collect()] == ["T-Shirt", "Usb Hub"]
    cust = cleaned.customers.orderBy("customer_id").collect()
    assert [c.segment for c in cust] == ["New", "VIP", "Vip"]
    assert [c.country for c in cust] == ["Usa", "UK", "Germany"]
    assert [r.subcategory for r in cleaned.products.orderBy("product_id").collect()] == ["C", "A"]


def test_allocations(fact):
    rows = {
        r.order_item_id: r
        for r in fact.groupBy("order_item_id").agg(
            F.count(F.lit(1)).alias("n"),
            F.first("item_weight").alias("w"),
            F.first("allocated_shipping_cost").alias("s"),
            F.first("allocated_payment_fee").alias("f"),
            F.first("allocated_refund").alias("r"),
            F.first("gross_profit").alias("gp"),
            F.first("net_profit").alias("np"),
            F.first("total_leakage").alias("l"),
        ).collect()
    }
    expected = {
        1: (2, 5 / 9, 5, 2, 25, 60, 28, 32),
        2: (1, 4 / 9, 4, 1.6, 20, -10, -35.6, 45.6),
        3: (1, 1, 5, 2, 0, -20, -27, 37),
        4: (1, 1, 4, 1, 0, 30, 25, 5),
    }
    for item, exp in expected.items():
        r = rows[item]
        assert r.n == exp[0]
        for got, want in zip([r.w, r.s, r.f, r.r, r.gp, r.np, r.l], exp[1:]):
            assert got == pytest.approx(want, abs=1e-9)


def test_leakage_total_with_and_without_fanout(cleaned, fact):
    t = analysis.leakage_total(fact).first()
    assert (t.total_leakage, t.leakage_rate) == (151.6, 33.69)
    t = analysis.leakage_total(flat_fact(cleaned, fan_out=False)).first()
    assert (t.total_leakage, t.leakage_rate) == (119.6, 34.17)


def test_quarter_trend(fact):
    q = {r.quarter: r for r in analysis.leakage_by_quarter(fact).collect()}
    assert (q[1].total_leakage, q[1].leakage_rate) == (146.6, 36.65)
    assert (q[3].total_leakage, q[3].leakage_rate, q[3].leakage_change) == (5.0, 10.0, -26.65)
    assert q[1].prev_leakage is None


def test_refunded_rows_include_siblings(fact):
    cat = {r.category: r for r in analysis.refunds_by_category(fact).collect()}
    assert (cat["Electronics"].total_items, cat["Electronics"].refunds_count) == (2, 1)


def test_campaign_rank_puts_unprofitable_first(fact):
    c = {r.campaign_name: r for r in analysis.campaign_margin(fact).collect()}
    assert c["Black Friday"].discount_to_profit_ratio is None
    assert c["Black Friday"].campaign_rank == 1
    assert (c["No Campaign"].discount_to_profit_ratio, c["No Campaign"].campaign_rank) == (0.14, 2)


def test_discount_buckets(cleaned, fact):
    b = {r.order_id: r.discount_bucket for r in analysis.order_discount_buckets(fact).collect()}
    assert b[101] == "High" and b[100] == "Low"
    b = {
        r.order_id: r.discount_bucket
        for r in analysis.order_discount_buckets(flat_fact(cleaned, fan_out=False)).collect()
    }
    assert b[100] == "Medium"


def test_tenure_wraps_and_skips_orders_before_signup(fact):
    t = {r.months_since_signup: r.orders for r in analysis.leakage_by_tenure(fact).collect()}
    assert t == {2: 1, 0: 1}


def test_pareto(fact):
    rows = [tuple(r) for r in analysis.leakage_pareto(fact).collect()]
    assert rows == [(100, 109.6, 72.3, 1, 33.33)]
    s = reports.pareto_summary(fact).first()
    assert (s.top_orders, s.pct_of_orders, s.top_leakage) == (1, 33.33, 109.6)


def test_fact_orders(cleaned):
    o = {r.order_id: r for r in fact_orders(cleaned.orders, cleaned.refunds).collect()}
    assert float(o[100].total_leakage) == 77.6 and float(o[100].leakage_rate_pct) == 38.8
    assert float(o[103].total_leakage) == 5.0 and o[103].leakage_rate_pct is None


def test_fact_order_items(cleaned):
    rows = {r.order_item_id: r for r in fact_order_items(cleaned).collect()}
    assert len(rows) == 4
    assert float(rows[1].refund_amount) == 45.0
    assert rows[1].refund_reason == "Damaged" == rows[1].refund_reason_direct
    assert rows[1].campaign_name is None


def test_calendar(cleaned):
    d = {r.date_id.isoformat(): r for r in dim_dates(cleaned.orders).collect()}
    assert len(d) == 306  # 2024-02-29 .. 2024-12-30, both included
    assert d["2024-12-30"].week == 1 and d["2024-12-30"].year == 2024
    assert d["2024-03-15"].month_name == "March    "
    assert d["2024-05-05"].month_name == "May      " and d["2024-05-05"].day_of_week == 0


def test_reason_percentages(spark):
    rows = [("Damaged", 1.0)] * 3 + [("Wrong Item", 2.0)] + [(None, 0.0)]
    fact = spark.createDataFrame(rows, "refund_reason string, allocated_refund double")
    groups = {r.reason: r.reason_pct for r in drilldown.refund_reasons(fact, "groups").collect()}
    shares = {r.reason: r.reason_pct for r in drilldown.refund_reasons(fact, "rows").collect()}
    assert groups == {"Damaged": 150.0, "Wrong Item": 50.0}
    assert shares == {"Damaged": 75.0, "Wrong Item": 25.0}


def test_refund_reason_matrix_shares_within_category(spark):
    rows = [
        ("Toys", "Damaged", 3.0),
        ("Toys", "Damaged", 1.0),
        ("Toys", None, 4.0),
        ("Toys", "Wrong Item", 0.0),
        (None, "Damaged", 2.0),
        ("Books", "Late", 5.0),
    ]
    fact = spark.createDataFrame(rows, "category string, refund_reason string, allocated_refund double")
    got = [tuple(r) for r in reports.refund_reason_matrix(fact).collect()]
    assert got == [
        (None, "Damaged", 1, 2.0, 100.0),
        ("Books", "Late", 1, 5.0, 100.0),
        ("Toys", None, 1, 4.0, 50.0),
        ("Toys", "Damaged", 2, 4.0, 50.0),
    ]


def test_empty_fact_gives_one_row_of_nulls(fact):
    empty = fact.limit(0)
    r = analysis.leakage_total(empty).collect()
    assert len(r) == 1 and r[0].total_leakage is None and r[0].leakage_rate is None
    assert analysis.leakage_by_channel(empty).count() == 0
    assert drilldown.discounts_vs_refunds(empty).count() == 1


# Worked out by hand from the five rows of the golden fact.
RESULTS = {
    analysis.leakage_by_type: [(120.0, 31.6, 26.67, 7.02)],
    analysis.leakage_by_channel: [("Mobile", 109.6, 36.53, 1), ("Web", 42.0, 28.0, 2)],
    analysis.profit_by_region: [("Europe", -2.0, 28.0, 1), ("North America", 20.4, 36.53, 2)],
    analysis.leakage_by_segment: [("VIP", 37.0, 37.0, 1), ("New", 36.53, 109.6, 2), ("Vip", 10.0, 5.0, 3)],
    analysis.segment_profitability: [("VIP", "Unprofitable", -27.0), ("New", "Profitable", 20.4), ("Vip", "Profitable", 25.0)],
    analysis.loss_making_products: [("Usb Hub", "Unprofitable", -30.0, 1)],
    drilldown.refunds_by_subcategory: [("C", 3, 2, 50.0, 0.67, 1)],
    drilldown.refunds_by_product: [("T-Shirt", 3, 2, 50.0, 0.67, 1)],
    drilldown.refunds_by_region_segment: [
        ("North America", "New", "Damaged", 1, 25.0, 1.0, 1),
        ("North America", "New", "Not As Described", 1, 25.0, 1.0, 1),
        ("Europe", "Vip", None, 0, 0.0, 0.0, 3),
    ],
    drilldown.subcategory_refund_reasons: [("Damaged", 1, 25.0, 50.0), ("Not As Described", 1, 25.0, 50.0)],
    drilldown.channel_leakage_by_type: [(90.0, 19.6, 30.0, 6.53)],
    drilldown.channel_segments: [("New", 3, 3, 70.0, 1.0, 36.53, 1)],
    drilldown.channel_categories: [("Electronics", 45.6, 45.6, 1), ("Clothing", 64.0, 32.0, 2)],
    drilldown.discounts_vs_refunds: [(20.0, 20.0, 20.0, 20.0)],
    drilldown.channel_refund_reasons: [(None, 1, 20.0, 100.0)],
    reports.revenue_waterfall: [
        ("gross_revenue", 450.0, 100.0, None),
        ("discounts", 50.0, 11.11, 32.98),
        ("shipping", 23.0, 5.11, 15.17),
        ("payment_fees", 8.6, 1.91, 5.67),
        ("refunds", 70.0, 15.56, 46.17),
        ("revenue_kept", 298.4, 66.31, None),
    ],
    reports.profit_by_discount_bucket: [("High", 1, -27.0), ("Low", 2, 45.4)],
    reports.leakage_by_cohort: [(date(2023, 1, 1), 1, 36.53, 109.6), (date(2024, 1, 1), 1, 37.0, 37.0), (date(2024, 12, 1), 1, 10.0, 5.0)],
    reports.leakage_dense_rank: [("Mobile", 109.6, 1), ("Web", 42.0, 2)],
    reports.leakage_rate_by_dimension: [
        ("channel", "Mobile", 109.6, 36.53, 1), ("channel", "Web", 42.0, 28.0, 2),
        ("region", "North America", 109.6, 36.53, 1), ("region", "Europe", 42.0, 28.0, 2),
        ("segment", "VIP", 37.0, 37.0, 1), ("segment", "New", 109.6, 36.53, 2), ("segment", "Vip", 5.0, 10.0, 3),
    ],
}


@pytest.mark.parametrize("question", RESULTS, ids=lambda q: q.__name__)
def test_answers_of_the_golden_shop(fact, question):
    assert [tuple(r) for r in question(fact).collect()] == RESULTS[question]


def test_checks_list_the_offending_rows(spark):
    orders = [(1, 100, 10, 90), (2, 100, 10, 80), (3, 100, None, 5), (2, 100, 10, 80)]
    orders = spark.createDataFrame(orders, "order_id long, gross_revenue int, discount_amount int, net_revenue int")
    items = [(1, 1, 2, 5, 1, 9), (2, None, 2, 5, 1, 10), (3, 9, 0, 5, 0, 0), (4, 1, 1, -1, None, None), (5, 2, None, None, None, -1)]
    items = spark.createDataFrame(items, "item long, order_id long, quantity int, unit_price int, discount_amount int, total_price int")
    ids = lambda df: sorted(r[0] for r in df.collect())
    assert ids(quality.check_order_revenue(orders)) == [2, 2]
    assert [tuple(r) for r in quality.check_duplicates(orders).collect()] == [(2, 2)]
    assert ids(quality.check_item_totals(items).select("item")) == [2]
    assert ids(quality.check_orphan_items(items, orders).select("item")) == [2, 3]
    assert ids(quality.check_item_ranges(items).select("item")) == [3, 4, 5]
    assert ids(preview(orders, 2, order_by="order_id")) == [1, 2] and preview(orders, 20).count() == 4


def test_dimensions_keep_every_row(cleaned):
    assert dim_customers(cleaned.customers).count() == 3 and dim_products(cleaned.products).count() == 2
    assert {r.product_id: r.category for r in dim_products(cleaned.products).collect()} == {10: "Clothing", 11: "Electronics"}


def test_headers_are_held_against_their_lines(spark):
    orders = spark.createDataFrame(
        [(1, None, "Web", D(100), D(10), D(90)), (2, None, "Web", D(50), D(0), D(50)), (3, None, "Web", D(7), None, D(7)), (4, None, "Web", D(0), D(0), D(0))],
        "order_id long, order_date date, channel string, gross_revenue decimal(12,2), discount_amount decimal(12,2), net_revenue decimal(12,2)")
    items = spark.createDataFrame(
        [(1, 2, D(25), D(5), D(45)), (1, 1, D(50), D(5), D(45)), (2, 1, D(40), D(0), D(40)), (3, 1, D(7), D(0), D(7)), (None, 1, D(9), D(0), D(9))],
        "order_id long, quantity int, unit_price decimal(10,2), discount_amount decimal(10,2), total_price decimal(12,2)")
    differing = {r.order_id: (r.header_gross, r.items_gross, r.items_discount, r.items_net) for r in quality.reconcile_order_facts(orders, items).collect()}
    assert differing == {2: (50, 40, 0, 40), 3: (7, 7, 0, 7)}
    assert [r.order_id for r in quality.orders_without_lines(orders, items).collect()] == [4]
