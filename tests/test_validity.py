"""Constraints that keep bad rows out, and refunds without support, on made-up rows."""

import os
from datetime import date
from decimal import Decimal as D

from golden import CUSTOMERS, DISCOUNTS, ITEMS, ORDERS, PRODUCTS, REFUNDS
from marginscope.operators.quality import unsupported_refunds
from marginscope.operators.validity import judge_sources
from marginscope.plans.publish import load_valid_sources
from marginscope.schemas import schema_of


def _tables(spark, **more):
    rows = {"customers": CUSTOMERS, "products": PRODUCTS, "orders": ORDERS, "order_items": ITEMS, "discounts": DISCOUNTS, "refunds": REFUNDS}
    return {t: spark.createDataFrame(r + more.get(t, []), schema_of(t)) for t, r in rows.items()}


def test_empty_sources_are_valid(spark):
    judged = judge_sources({t: df.limit(0) for t, df in _tables(spark).items()})
    assert all(j.broken.count() == j.accepted.count() == j.rejected.count() == 0 for j in judged.values())


def test_each_refund_issue(spark):
    day = date(2024, 3, 15)
    tables = _tables(
        spark,
        orders=[(300, 1, None, None, None, *(None,) * 5), (301, 1, day, None, None, *(None,) * 5), (301, 1, date(2024, 3, 1), None, None, *(None,) * 5)],
        order_items=[(30, 300, 10, 1, D(10), None, None), (31, 301, 10, 1, D(10), D(1), None), (32, 301, 10, 1, D(10), D(1), None), (33, None, 10, 1, D(1), D(0), D(1))],
        refunds=[
            (30, None, 10, day, D(1), None),
            (31, 999, 10, day, D(1), None),
            (32, 100, None, day, None, None),
            (33, 301, 10, date(2024, 2, 29), D(9), None),
            (34, 301, 10, date(2024, 3, 2), D("9.01"), None),  # with the one before, one cent too much
            (35, 301, 10, None, None, None),
            (36, 300, 10, date(2020, 1, 1), D(500), None),  # undated order, discount unknown
        ],
    )
    found = unsupported_refunds(tables["refunds"], tables["orders"], tables["order_items"]).collect()
    assert {(r.refund_id, r.issue) for r in found} == {
        (30, "unknown_order"), (30, "product_not_ordered"), (31, "unknown_order"), (31, "product_not_ordered"), (32, "product_not_ordered"),
        (33, "before_order"), (33, "above_price"), (34, "above_price"), (35, "above_price"),
    }
    assert len(found) == 9
