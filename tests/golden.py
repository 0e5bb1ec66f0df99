"""A small hand-made shop whose results were worked out by hand from the rules.

The rows are invented for the tests.
"""

from datetime import date
from decimal import Decimal as D

from marginscope.schemas import schema_of

CUSTOMERS = [
    (1, date(2023, 1, 10), " new", "usa"),
    (2, date(2024, 1, 31), "VIP ", " UK"),
    (3, date(2024, 12, 1), "vip", "germany"),
]
PRODUCTS = [
    (10, "t-shirt", "clothing", "c ", D("20.00")),
    (11, "usb hub", " ELECTRONICS", "a", D("90.00")),
]
ORDERS = [
    (100, 1, date(2024, 3, 15), "north america", "mobile", D(200), D(20), D(180), D(9), D("3.60")),
    (101, 2, date(2024, 2, 29), "EUROPE", "web", D(100), D(30), D(70), D(5), D(2)),
    (102, 3, date(2024, 7, 1), "europe", "web", D(50), D(0), D(50), D(4), D(1)),
    (103, 1, date(2024, 12, 30), "europe", "web", D(0), D(0), D(0), D(5), D(0)),
]
ITEMS = [
    (1, 100, 10, 2, D(50), D(0), D(100)),
    (2, 100, 11, 1, D(100), D(20), D(80)),
    (3, 101, 11, 1, D(100), D(30), D(70)),
    (4, 102, 10, 1, D(50), D(0), D(50)),
]
DISCOUNTS = [
    (1, 2, "coupon", None, D("0.20")),
    (2, 3, "seasonal", "black friday", D("0.30")),
]
REFUNDS = [
    (1, 100, 10, date(2024, 3, 20), D(27), "damaged"),
    (2, 100, 10, date(2024, 3, 22), D(18), None),
]


def golden_sources(spark):
    rows = {
        "customers": CUSTOMERS,
        "products": PRODUCTS,
        "orders": ORDERS,
        "order_items": ITEMS,
        "discounts": DISCOUNTS,
        "refunds": REFUNDS,
    }
    return {t: spark.createDataFrame(r, schema_of(t)) for t, r in rows.items()}


def write_golden(spark, folder):
    """Store the golden shop as the six source files of a source folder."""
    from marginscope.sources.io import SOURCE_FILES

    for t, df in golden_sources(spark).items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{SOURCE_FILES[t]}.parquet")
    return folder
