"""Declared schemas of the six shop source tables and of the derived tables.

Keys are ``bigint``, money is ``decimal(p,2)`` and dates are ``date``; every
loader casts to these types so that arithmetic on money stays exact.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

SOURCE_DDL = {
    "customers": "customer_id BIGINT, signup_date DATE, segment STRING, country STRING",
    "products": (
        "product_id BIGINT, product_name STRING, category STRING, subcategory STRING, "
        "cogs DECIMAL(10,2)"
    ),
    "orders": (
        "order_id BIGINT, customer_id BIGINT, order_date DATE, region STRING, channel STRING, "
        "gross_revenue DECIMAL(12,2), discount_amount DECIMAL(12,2), net_revenue DECIMAL(12,2), "
        "shipping_cost DECIMAL(10,2), payment_fee DECIMAL(10,2)"
    ),
    "order_items": (
        "order_item_id BIGINT, order_id BIGINT, product_id BIGINT, quantity INT, "
        "unit_price DECIMAL(10,2), discount_amount DECIMAL(10,2), total_price DECIMAL(12,2)"
    ),
    "discounts": (
        "discount_id BIGINT, order_item_id BIGINT, discount_type STRING, campaign_name STRING, "
        "discount_rate DECIMAL(5,2)"
    ),
    "refunds": (
        "refund_id BIGINT, order_id BIGINT, product_id BIGINT, refund_date DATE, "
        "refund_amount DECIMAL(10,2), reason STRING"
    ),
}

# Primary key of each source table.
PRIMARY_KEYS = {
    "customers": "customer_id",
    "products": "product_id",
    "orders": "order_id",
    "order_items": "order_item_id",
    "discounts": "discount_id",
    "refunds": "refund_id",
}

# Declared links: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("discounts", "order_item_id", "order_items", "order_item_id"),
    ("refunds", "order_id", "orders", "order_id"),
    ("refunds", "product_id", "products", "product_id"),
]

# Declared column rules: (table, rule name, kind, column, argument).
# kind 'min0' means value >= 0, 'pos' value > 0, 'unit' 0 <= value <= 1,
# 'required' not NULL, 'maxlen' at most that many characters.  NULL passes all
# but 'required'.
COLUMN_RULES = [
    ("orders", "gross_revenue", "min0", None),
    ("orders", "discount_amount", "min0", None),
    ("orders", "net_revenue", "min0", None),
    ("orders", "shipping_cost", "min0", None),
    ("orders", "payment_fee", "min0", None),
    ("order_items", "unit_price", "min0", None),
    ("order_items", "discount_amount", "min0", None),
    ("order_items", "total_price", "min0", None),
    ("order_items", "quantity", "pos", None),
    ("products", "cogs", "min0", None),
    ("products", "cogs", "required", None),
    ("refunds", "refund_amount", "min0", None),
    ("discounts", "discount_rate", "unit", None),
    ("customers", "segment", "maxlen", 20),
    ("customers", "country", "maxlen", 50),
    ("products", "product_name", "maxlen", 100),
    ("products", "category", "maxlen", 50),
    ("products", "subcategory", "maxlen", 50),
    ("orders", "region", "maxlen", 50),
    ("orders", "channel", "maxlen", 50),
    ("discounts", "discount_type", "maxlen", 50),
    ("discounts", "campaign_name", "maxlen", 100),
    ("refunds", "reason", "maxlen", 100),
]

FLAT_FACT_DDL = (
    "order_id BIGINT, order_item_id BIGINT, customer_id BIGINT, product_id BIGINT, "
    "order_date DATE, signup_date DATE, region STRING, channel STRING, segment STRING, "
    "country STRING, category STRING, subcategory STRING, product_name STRING, "
    "discount_type STRING, campaign_name STRING, discount_rate DECIMAL(5,2), "
    "refund_reason STRING, quantity INT, unit_price DECIMAL(10,2), "
    "gross_revenue DECIMAL(20,2), discount_amount DECIMAL(10,2), net_revenue DECIMAL(12,2), "
    "total_cogs DECIMAL(20,2), item_weight DOUBLE, allocated_shipping_cost DOUBLE, "
    "allocated_payment_fee DOUBLE, allocated_refund DOUBLE, gross_profit DOUBLE, "
    "net_profit DOUBLE, total_leakage DOUBLE"
)


def schema_of(table: str) -> StructType:
    """The declared ``StructType`` of a source table."""
    return StructType.fromDDL(SOURCE_DDL[table])


def columns_of(ddl: str) -> list[str]:
    """Column names of a DDL string, in order (no session needed)."""
    names, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].split()[0])
            start = i + 1
    return names
