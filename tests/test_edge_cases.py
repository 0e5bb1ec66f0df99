"""Edge cases of allocation, deletion and loading, on small invented rows."""

import os
from datetime import date
from decimal import Decimal as D

import pytest

from marginscope.operators.cleaning import clean_all, clean_orders
from marginscope.operators.facts import flat_fact
from marginscope.schemas import schema_of
from marginscope.sources.io import load_source


def _shop(spark, orders, items, discounts=(), refunds=()):
    return clean_all(
        {
            "customers": spark.createDataFrame([(1, date(2020, 1, 1), "New", "UK")], schema_of("customers")),
            "products": spark.createDataFrame([(10, "a", "Books", "A", D("1.00"))], schema_of("products")),
            "orders": spark.createDataFrame(orders, schema_of("orders")),
            "order_items": spark.createDataFrame(items, schema_of("order_items")),
            "discounts": spark.createDataFrame(list(discounts), schema_of("discounts")),
            "refunds": spark.createDataFrame(list(refunds), schema_of("refunds")),
        }
    )


def _order(oid, gross, disc, net, ship, fee):
    return (oid, 1, date(2024, 5, 1), "Europe", "Web", D(gross), D(disc), D(net), D(ship), D(fee))


def test_three_equal_lines_share_shipping(spark):
    c = _shop(
        spark,
        [_order(1, "30", "0", "30", "10", "0")],
        [(i, 1, 10, 1, D(10), D(0), D(10)) for i in (1, 2, 3)],
    )
    shares = [r.allocated_shipping_cost for r in flat_fact(c).collect()]
    assert shares == pytest.approx([10 / 3] * 3, abs=1e-12)
    assert round(shares[0], 8) == 3.33333333


def test_fully_discounted_order_has_no_weight(spark):
    c = _shop(
        spark,
        [_order(1, "20", "20", "0", "5", "1")],
        [(1, 1, 10, 1, D(10), D(10), D(0)), (2, 1, 10, 1, D(10), D(10), D(0))],
        refunds=[(1, 1, 10, date(2024, 5, 3), D(4), None)],
    )
    rows = flat_fact(c).collect()
    assert len(rows) == 2
    for r in rows:
        assert r.item_weight is None and r.allocated_shipping_cost is None
        assert r.allocated_refund == 0.0 and r.total_leakage is None and r.net_profit is None


def test_null_net_survives_deletion(spark):
    orders = spark.createDataFrame(
        [
            (1, 1, date(2024, 5, 1), "x", "y", D(10), D(1), None, D(1), D(1)),
            (2, 1, date(2024, 5, 1), "x", "y", D(10), D(1), D(8), D(1), D(1)),
            (3, 1, date(2024, 5, 1), "x", "y", D(-1), None, None, D(1), D(1)),
        ],
        schema_of("orders"),
    )
    assert sorted(r.order_id for r in clean_orders(orders).collect()) == [1]


def test_unbalanced_order_drops_out_of_the_fact(spark):
    c = _shop(
        spark,
        [_order(1, "10", "0", "9", "1", "0"), _order(2, "10", "0", "10", "1", "0")],
        [(1, 1, 10, 1, D(10), D(0), D(10)), (2, 2, 10, 1, D(10), D(0), D(10))],
    )
    assert [r.order_id for r in flat_fact(c).collect()] == [2]
    assert c.order_items.count() == 2


def test_campaign_without_type_is_filled(spark):
    c = _shop(
        spark,
        [_order(1, "10", "1", "9", "1", "0")],
        [(1, 1, 10, 1, D(10), D(1), D(9))],
        discounts=[(1, 1, None, "summer sale", D("0.10"))],
    )
    r = flat_fact(c).first()
    assert (r.discount_type, r.campaign_name) == ("No Discount", "No Campaign")


def test_csv_without_discount_column_defaults_to_zero(spark, workdir):
    path = os.path.join(workdir, "items.csv")
    with open(path, "w") as f:
        f.write("order_item_id,order_id,product_id,quantity,unit_price,total_price\n1,1,10,2,3.50,7.00\n")
    df = load_source(spark, "order_items", path, "csv")
    r = df.first()
    assert r.discount_amount == D("0.00") and r.unit_price == D("3.50")
    assert dict(df.dtypes)["order_item_id"] == "bigint"


def test_explicit_null_discount_stays_null(spark, workdir):
    path = os.path.join(workdir, "items.csv")
    with open(path, "w") as f:
        f.write("order_item_id,order_id,product_id,quantity,unit_price,discount_amount,total_price\n"
                "1,1,10,2,3.50,,7.00\n")
    assert load_source(spark, "order_items", path, "csv").first().discount_amount is None


def test_discount_bucket_edges_are_exact(spark):
    from marginscope.plans.analysis import order_discount_buckets

    # discount / gross exactly on and around the 0.1 and 0.3 edges.
    rows = [
        (1, D("9.99"), D("100.00")), (2, D("10.00"), D("100.00")), (3, D("29.99"), D("100.00")),
        (4, D("30.00"), D("100.00")), (5, D("1.00"), D("0.00")), (6, None, D("50.00")),
        (7, D("1.00"), D("3.00")),
    ]
    fact = spark.createDataFrame(
        [(o, d, g, 1, 0.0) for o, d, g in rows],
        "order_id bigint, discount_amount decimal(10,2), gross_revenue decimal(20,2), "
        "quantity int, net_profit double",
    )
    got = {r.order_id: r.discount_bucket for r in order_discount_buckets(fact).collect()}
    assert got == {1: "Low", 2: "Medium", 3: "Medium", 4: "High", 5: "Low", 6: "Low", 7: "High"}


@pytest.mark.parametrize("later,earlier,months", [
    (date(2024, 3, 15), date(2023, 1, 10), 14),
    (date(2024, 2, 29), date(2024, 1, 31), 0),
    (date(2024, 3, 1), date(2024, 1, 31), 1),
    (date(2024, 12, 31), date(2024, 12, 31), 0),
    (date(2025, 1, 30), date(2024, 1, 31), 11),
])
def test_whole_months(spark, later, earlier, months):
    from marginscope.functions.expressions import whole_months

    df = spark.createDataFrame([(later, earlier)], "a date, b date")
    assert df.select(whole_months("a", "b").alias("m")).first().m == months
