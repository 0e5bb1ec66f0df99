"""Data-quality checks and table audits.

The checks return the offending rows for a person to read.  The audits turn the
declared keys, links and column rules into counts, one row per
(table_name, rule), so a pipeline can refuse to publish when any is non-zero.
Every audit is a single aggregation per table (or an anti-join per link), so it
costs one pass over the data whatever the number of rules.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginscope.schemas import COLUMN_RULES, FOREIGN_KEYS, PRIMARY_KEYS

AUDIT_SCHEMA = "table_name string, rule string, violations bigint"


def check_order_revenue(orders: DataFrame) -> DataFrame:
    """Order rows whose net revenue differs from gross minus discount (all three set)."""
    g, d, n = F.col("gross_revenue"), F.col("discount_amount"), F.col("net_revenue")
    return orders.filter(g.isNotNull() & d.isNotNull() & n.isNotNull() & (n != g - d))


def check_item_totals(items: DataFrame) -> DataFrame:
    """Lines whose total differs from quantity * unit price - discount (all set)."""
    q, p, d, t = (F.col(c) for c in ("quantity", "unit_price", "discount_amount", "total_price"))
    known = q.isNotNull() & p.isNotNull() & d.isNotNull() & t.isNotNull()
    return items.filter(known & (t != q * p - d))


def check_orphan_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines that belong to no order, including those with a NULL order id.

    An anti-join never matches a NULL key, so a NULL order id is reported; an
    order present twice does not repeat the line.
    """
    return items.join(orders.select("order_id"), "order_id", "left_anti").select(*items.columns)


def unknown_order_ids(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Each order id of a line, NULL included, that no order has."""
    return check_orphan_items(items.select("order_id").distinct(), orders)


def check_item_ranges(items: DataFrame) -> DataFrame:
    """Lines with a non-positive quantity or a negative unit price or total."""
    bad = (
        F.coalesce(F.col("quantity") <= 0, F.lit(False))
        | F.coalesce(F.col("unit_price") < 0, F.lit(False))
        | F.coalesce(F.col("total_price") < 0, F.lit(False))
    )
    return items.filter(bad)


def check_duplicates(df: DataFrame, keys: Sequence[str] = ("order_id",)) -> DataFrame:
    """Key values carried by more than one row, with how many rows carry them."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).cast("bigint").alias("count"))
        .filter(F.col("count") > 1)
    )


def _unpivot_counts(table: str, counts: DataFrame, rules: list[str]) -> DataFrame:
    """One aggregate row of named counts -> one row per (table_name, rule)."""
    return counts.select(
        F.lit(table).alias("table_name"),
        F.explode(
            F.array(*[F.struct(F.lit(r).alias("rule"), F.col(f"`{r}`").alias("violations")) for r in rules])
        ).alias("x"),
    ).select("table_name", "x.rule", F.col("x.violations").cast("bigint").alias("violations"))


def audit_primary_keys(tables: Mapping[str, DataFrame], keys: Mapping[str, str]) -> DataFrame:
    """Rule 'pk:<key>': rows minus distinct non-NULL key values (0 when the key is
    unique and never NULL)."""
    parts = []
    for table, key in keys.items():
        df = tables[table]
        rule = f"pk:{key}"
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        counts = per_key.agg(
            (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(key)).alias(rule)
        )
        parts.append(_unpivot_counts(table, counts, [rule]))
    return _union(parts)


def audit_foreign_keys(
    tables: Mapping[str, DataFrame], links: Sequence[tuple[str, str, str, str]]
) -> DataFrame:
    """Rule 'fk:<column>': non-NULL child values with no parent row."""
    parts = []
    for child, col, parent, pcol in links:
        c = tables[child].select(col).filter(F.col(col).isNotNull())
        p = tables[parent].select(F.col(pcol).alias(col))
        missing = c.join(p, col, "left_anti").agg(F.count(F.lit(1)).alias(f"fk:{col}"))
        parts.append(_unpivot_counts(child, missing, [f"fk:{col}"]))
    return _union(parts)


def rule_violation(kind: str, col: str, arg) -> F.Column:
    """Whether a row breaks a rule of :data:`marginscope.schemas.COLUMN_RULES` (or NULL)."""
    c = F.col(col)
    if kind == "min0":
        return c < 0
    if kind == "pos":
        return c <= 0
    if kind == "unit":
        return (c < 0) | (c > 1)
    if kind == "required":
        return c.isNull()
    if kind == "maxlen":
        return F.char_length(c) > arg
    raise ValueError(kind)


def _rule_name(kind: str, col: str) -> str:
    return f"required:{col}" if kind == "required" else f"check:{col}"


def audit_column_rules(tables: Mapping[str, DataFrame], rules=COLUMN_RULES) -> DataFrame:
    """Rules 'check:<column>' (a NULL passes) and 'required:<column>'; one
    aggregation per table counts every rule at once."""
    parts = []
    for table in dict.fromkeys(r[0] for r in rules):
        if table not in tables:
            continue
        mine = [r for r in rules if r[0] == table]
        names = [_rule_name(k, c) for _, c, k, _ in mine]
        counts = tables[table].agg(
            *[
                F.count_if(F.coalesce(rule_violation(k, c, a), F.lit(False))).alias(n)
                for (_, c, k, a), n in zip(mine, names)
            ]
        )
        parts.append(_unpivot_counts(table, counts, names))
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_sources(
    sources: Mapping[str, DataFrame], names: Mapping[str, str] | None = None
) -> DataFrame:
    """Keys, links and column rules of the six raw tables.

    ``names`` maps the logical table names to the names to report (the orders
    source is stored as ``shop_orders``).
    """
    audit = _union(
        [
            audit_primary_keys(sources, PRIMARY_KEYS),
            audit_foreign_keys(sources, FOREIGN_KEYS),
            audit_column_rules(sources),
        ]
    )
    if names:
        mapping = F.create_map(*[F.lit(x) for kv in names.items() for x in kv])
        audit = audit.withColumn(
            "table_name", F.coalesce(mapping[F.col("table_name")], F.col("table_name"))
        )
    return audit


def audit_cleaned_links(cleaned: Mapping[str, DataFrame]) -> DataFrame:
    """Cleaned child rows whose parent was deleted or never existed (deletions of
    bad orders do not cascade)."""
    return audit_foreign_keys(cleaned, FOREIGN_KEYS)


MART_KEYS = {
    "dim_customers": "customer_id",
    "dim_products": "product_id",
    "dim_dates": "date_id",
    "fact_orders": "order_id",
    "fact_order_items": "order_item_id",
}

MART_LINKS = [
    ("fact_orders", "customer_id", "dim_customers", "customer_id"),
    ("fact_orders", "date_id", "dim_dates", "date_id"),
    ("fact_order_items", "order_id", "fact_orders", "order_id"),
    ("fact_order_items", "product_id", "dim_products", "product_id"),
    ("fact_order_items", "customer_id", "dim_customers", "customer_id"),
    ("fact_order_items", "date_id", "dim_dates", "date_id"),
]


def audit_mart(mart: Mapping[str, DataFrame]) -> DataFrame:
    """Unique non-NULL keys of the five mart tables and the links of the facts.

    Stacked discounts repeat item keys in ``fact_order_items``, which the key
    rule reports."""
    return audit_primary_keys(mart, MART_KEYS).unionByName(audit_foreign_keys(mart, MART_LINKS))


def require_clean(audit: DataFrame) -> None:
    """Raise if any audit count is non-zero (strict mode)."""
    bad = audit.filter(F.col("violations") != 0).collect()  # one row for each rule
    if bad:
        listed = ", ".join(f"{r.table_name} {r.rule}={r.violations}" for r in bad)
        raise ValueError(f"audit failed: {listed}")


def orders_without_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders that no order line refers to, with their header revenue amounts."""
    return orders.join(items.select("order_id"), "order_id", "left_anti").select(
        "order_id", "order_date", "channel", "gross_revenue", "discount_amount", "net_revenue"
    )


def reconcile_order_facts(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose header gross, discount or net disagree with the sums over their
    lines (each line once), or whose header amount is NULL."""
    sums = items.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).alias("_g"),
        F.sum("discount_amount").alias("_d"),
        F.sum("total_price").alias("_n"),
    )
    zero = F.lit(0).cast("decimal(22,2)")
    o = orders.join(sums, "order_id", "left").select(
        "order_id",
        F.col("gross_revenue").alias("header_gross"),
        F.coalesce(F.col("_g"), zero).cast("decimal(22,2)").alias("items_gross"),
        F.col("discount_amount").alias("header_discount"),
        F.coalesce(F.col("_d"), zero).cast("decimal(22,2)").alias("items_discount"),
        F.col("net_revenue").alias("header_net"),
        F.coalesce(F.col("_n"), zero).cast("decimal(22,2)").alias("items_net"),
    )
    differs = (
        ~F.col("header_gross").eqNullSafe(F.col("items_gross"))
        | ~F.col("header_discount").eqNullSafe(F.col("items_discount"))
        | ~F.col("header_net").eqNullSafe(F.col("items_net"))
    )
    return o.filter(differs)


def unsupported_refunds(refunds: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Refunds that their order does not support, one row per refund and issue.

    ``unknown_order``: no order has the refund's order_id.  ``product_not_ordered``: no line
    of that order has its product.  ``before_order``: refunded before the order's earliest
    date.  ``above_price``: all refunds of the product in the order add up to more than was
    charged for it; not tested if an amount of its lines is missing.  Orders, lines and
    refunds are summed up by their keys before they are joined, so repeated orders change
    nothing and no refund is repeated.
    """
    pair = ["order_id", "product_id"]
    known = [F.col(c).isNotNull() for c in pair]
    operands = F.col("quantity") * F.col("unit_price") - F.col("discount_amount")
    dated = orders.groupBy("order_id").agg(F.min("order_date").alias("_ordered"), F.lit(True).alias("_known"))
    charged = items.filter(known[0] & known[1]).groupBy(*pair).agg(
        F.when(F.count_if(operands.isNull()) == 0, F.sum(operands)).alias("_charged"), F.lit(True).alias("_bought")
    )
    refunded = refunds.filter(known[0] & known[1]).groupBy(*pair).agg(F.sum("refund_amount").alias("_refunded"))
    issues = {
        "unknown_order": F.col("_known").isNull(),
        "product_not_ordered": F.col("_bought").isNull(),
        "before_order": F.col("refund_date") < F.col("_ordered"),
        "above_price": F.coalesce(F.col("_refunded"), F.lit(0)) > F.col("_charged"),
    }
    found = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in issues.items()]))
    joined = refunds.join(dated, "order_id", "left").join(charged, pair, "left").join(refunded, pair, "left")
    return joined.select("refund_id", "order_id", "product_id", "refund_amount", F.explode(found).alias("issue"))
