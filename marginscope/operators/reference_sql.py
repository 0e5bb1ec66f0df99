"""Reference SQL (DuckDB dialect) for the cleaning, check, allocation, mart and
audit operators, over the source tables registered as views named
``customers``, ``products``, ``shop_orders``, ``order_items``, ``discounts`` and
``refunds``.  The tests run each statement next to the Spark operator and
compare the results; they state the same rules independently.
"""

from __future__ import annotations


def title_case_sql(x: str) -> str:
    """Trim, lower-case, upper-case the first character of each letter/digit run."""
    return (
        f"CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform("
        f"regexp_extract_all(lower(trim({x})), '[\\p{{L}}\\p{{N}}]+|[^\\p{{L}}\\p{{N}}]+'), "
        f"lambda r: replace(upper(r[1:1]), 'ẞ', 'SS') || r[2:]), '') END"
    )


def upper_sql(x: str) -> str:
    """Full upper-casing ('ß' becomes 'SS')."""
    return f"replace(upper(trim({x})), 'ẞ', 'SS')"


def round2_sql(x: str) -> str:
    """Round half away from zero on the decimal form of the value, as a double."""
    return f"CAST(round(CAST({x} AS DECIMAL(38,9)), 2) AS DOUBLE)"


def pct_sql(num: str, den: str) -> str:
    return f"CASE WHEN CAST({den} AS DOUBLE) <> 0 THEN 100.0 * CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) END"


def ratio_sql(num: str, den: str) -> str:
    return f"CASE WHEN CAST({den} AS DOUBLE) <> 0 THEN CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) END"


TC = title_case_sql
ORDER_COLS = (
    "order_id, customer_id, order_date, region, channel, gross_revenue, discount_amount, "
    "net_revenue, shipping_cost, payment_fee"
)
ITEM_COLS = "order_item_id, order_id, product_id, quantity, unit_price, discount_amount, total_price"

CLEAN_CUSTOMERS_SQL = f"""
SELECT customer_id, signup_date,
  CASE WHEN trim(segment) = 'VIP' THEN trim(segment) ELSE {TC('segment')} END AS segment,
  CASE WHEN trim(country) IN ('USA', 'UK') THEN trim(country) ELSE {TC('country')} END AS country
FROM customers
"""

CLEAN_PRODUCTS_SQL = f"""
SELECT product_id, {TC('product_name')} AS product_name, {TC('category')} AS category,
  {upper_sql('subcategory')} AS subcategory, cogs
FROM products
"""

QUARANTINED_ORDERS_SQL = f"""
WITH d AS (SELECT DISTINCT {ORDER_COLS} FROM shop_orders),
v AS (SELECT order_id, count(*) AS versions FROM d GROUP BY order_id HAVING count(*) > 1)
SELECT d.*, CAST(v.versions AS BIGINT) AS versions FROM d JOIN v USING (order_id)
"""

CLEAN_ORDERS_SQL = f"""
WITH d AS (SELECT DISTINCT {ORDER_COLS} FROM shop_orders),
single AS (SELECT order_id FROM d GROUP BY order_id HAVING count(*) = 1)
SELECT order_id, customer_id, order_date, {TC('region')} AS region, {TC('channel')} AS channel,
  gross_revenue, discount_amount, net_revenue, shipping_cost, payment_fee
FROM d WHERE order_id IN (SELECT order_id FROM single)
  AND NOT coalesce(gross_revenue < 0, false)
  AND NOT coalesce(net_revenue < 0, false)
  AND NOT coalesce(net_revenue <> gross_revenue - discount_amount, false)
"""

REPAIR_ITEM_TOTALS_SQL = """
SELECT order_item_id, order_id, product_id, quantity, unit_price, discount_amount,
  CAST(quantity * unit_price - discount_amount AS DECIMAL(12,2)) AS total_price
FROM order_items
"""

CLEAN_DISCOUNTS_SQL = f"""
SELECT discount_id, order_item_id, {TC('discount_type')} AS discount_type,
  coalesce({TC('campaign_name')}, 'No Campaign') AS campaign_name, discount_rate
FROM discounts
"""

CLEAN_REFUNDS_SQL = f"""
SELECT refund_id, order_id, product_id, refund_date, refund_amount, {TC('reason')} AS reason
FROM refunds
"""

# The cleaned tables as common table expressions, for the statements below.
CLEANED_CTE = f"""
c_customers AS ({CLEAN_CUSTOMERS_SQL}),
c_products AS ({CLEAN_PRODUCTS_SQL}),
c_orders AS ({CLEAN_ORDERS_SQL}),
c_items AS ({REPAIR_ITEM_TOTALS_SQL}),
c_discounts AS ({CLEAN_DISCOUNTS_SQL}),
c_refunds AS ({CLEAN_REFUNDS_SQL})
"""

ORDER_TOTALS_SQL = f"""
WITH {CLEANED_CTE}
SELECT order_id, CAST(sum(total_price) AS DECIMAL(22,2)) AS order_total
FROM c_items WHERE order_id IS NOT NULL GROUP BY order_id
"""

REFUND_TOTALS_SQL = """
SELECT order_id, CAST(sum(refund_amount) AS DECIMAL(20,2)) AS total_refund
FROM refunds WHERE order_id IS NOT NULL GROUP BY order_id
"""

PRODUCT_REFUNDS_SQL = f"""
WITH {CLEANED_CTE}
SELECT order_id, product_id, CAST(sum(refund_amount) AS DECIMAL(20,2)) AS refund_amount,
  max(reason COLLATE "C") AS reason
FROM c_refunds WHERE order_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY order_id, product_id
"""

ALLOCATE_COSTS_SQL = f"""
WITH {CLEANED_CTE},
ot AS (SELECT order_id, sum(total_price) AS t FROM c_items WHERE order_id IS NOT NULL GROUP BY order_id),
rt AS (SELECT order_id, sum(refund_amount) AS r FROM c_refunds GROUP BY order_id),
w AS (
  SELECT i.order_item_id, i.order_id, o.shipping_cost, o.payment_fee, rt.r,
    CASE WHEN ot.t <> 0 AND i.total_price IS NOT NULL
      THEN CAST(i.total_price AS DOUBLE) / CAST(ot.t AS DOUBLE) END AS item_weight
  FROM c_items i JOIN c_orders o USING (order_id) JOIN ot USING (order_id)
  LEFT JOIN rt USING (order_id))
SELECT order_item_id, order_id, item_weight,
  item_weight * CAST(shipping_cost AS DOUBLE) AS allocated_shipping_cost,
  item_weight * CAST(payment_fee AS DOUBLE) AS allocated_payment_fee,
  coalesce(item_weight * CAST(r AS DOUBLE), 0.0) AS allocated_refund
FROM w
"""

ORDERS_WITHOUT_LINES_SQL = f"""
WITH {CLEANED_CTE}
SELECT order_id, order_date, channel, gross_revenue, discount_amount, net_revenue
FROM c_orders o WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id)
"""

CHECK_ORDER_REVENUE_SQL = """
SELECT * FROM shop_orders
WHERE gross_revenue IS NOT NULL AND discount_amount IS NOT NULL AND net_revenue IS NOT NULL
  AND net_revenue <> gross_revenue - discount_amount
"""

CHECK_ITEM_TOTALS_SQL = """
SELECT * FROM order_items
WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND discount_amount IS NOT NULL
  AND total_price IS NOT NULL AND total_price <> quantity * unit_price - discount_amount
"""

CHECK_ORPHAN_ITEMS_SQL = """
SELECT i.* FROM order_items i
WHERE i.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
"""

CHECK_ITEM_RANGES_SQL = """
SELECT * FROM order_items WHERE quantity <= 0 OR unit_price < 0 OR total_price < 0
"""

CHECK_DUPLICATES_SQL = """
SELECT order_id, CAST(count(*) AS BIGINT) AS count FROM shop_orders
GROUP BY order_id HAVING count(*) > 1
"""

DIM_CUSTOMERS_SQL = f"WITH {CLEANED_CTE} SELECT * FROM c_customers"
DIM_PRODUCTS_SQL = f"WITH {CLEANED_CTE} SELECT * FROM c_products"

DIM_DATES_SQL = f"""
WITH {CLEANED_CTE},
days AS (
  SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS d
  FROM c_orders)
SELECT d AS date_id, CAST(year(d) AS INT) AS year, CAST(quarter(d) AS INT) AS quarter,
  CAST(month(d) AS INT) AS month, rpad(monthname(d), 9, ' ') AS month_name,
  CAST(weekofyear(d) AS INT) AS week, CAST(dayofweek(d) AS INT) AS day_of_week,
  rpad(dayname(d), 9, ' ') AS day_name
FROM days
"""

FACT_ORDERS_SQL = f"""
WITH {CLEANED_CTE},
rt AS (SELECT order_id, sum(refund_amount) AS r FROM c_refunds GROUP BY order_id),
o AS (
  SELECT c_orders.*, CAST(coalesce(rt.r, 0) AS DECIMAL(20,2)) AS total_refund
  FROM c_orders LEFT JOIN rt USING (order_id))
SELECT order_id, customer_id, order_date AS date_id, region, channel, gross_revenue,
  discount_amount, net_revenue, shipping_cost, payment_fee,
  CAST(net_revenue - shipping_cost - payment_fee AS DECIMAL(14,2)) AS contribution_margin,
  total_refund,
  CAST(discount_amount + shipping_cost + payment_fee + total_refund AS DECIMAL(22,2)) AS total_leakage,
  CASE WHEN gross_revenue <> 0 THEN CAST(round(
    CAST(100 * (discount_amount + shipping_cost + payment_fee + total_refund) AS DECIMAL(38,10))
    / gross_revenue, 2) AS DECIMAL(20,2)) END AS leakage_rate_pct
FROM o
"""


def _lines_sql(refund_table: str) -> str:
    """Included lines with weights and allocations (all cleaned lines in the totals)."""
    return f"""
ot AS (SELECT order_id, sum(total_price) AS t FROM c_items WHERE order_id IS NOT NULL GROUP BY order_id),
rt AS (SELECT order_id, sum(refund_amount) AS r FROM {refund_table} GROUP BY order_id),
lines AS (
  SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, i.unit_price, i.discount_amount,
    i.total_price, o.customer_id, o.order_date, o.region, o.channel, cu.signup_date, cu.segment,
    cu.country, p.product_name, p.category, p.subcategory, p.cogs,
    CASE WHEN ot.t <> 0 AND i.total_price IS NOT NULL
      THEN CAST(i.total_price AS DOUBLE) / CAST(ot.t AS DOUBLE) END AS item_weight,
    o.shipping_cost, o.payment_fee, rt.r
  FROM c_items i JOIN c_orders o USING (order_id) JOIN ot USING (order_id)
  LEFT JOIN rt USING (order_id)
  JOIN c_customers cu ON cu.customer_id = o.customer_id
  JOIN c_products p ON p.product_id = i.product_id),
alloc AS (
  SELECT *, item_weight * CAST(shipping_cost AS DOUBLE) AS allocated_shipping_cost,
    item_weight * CAST(payment_fee AS DOUBLE) AS allocated_payment_fee,
    coalesce(item_weight * CAST(r AS DOUBLE), 0.0) AS allocated_refund,
    CAST(quantity * unit_price AS DECIMAL(20,2)) AS gross_revenue,
    CAST(cogs * quantity AS DECIMAL(20,2)) AS total_cogs
  FROM lines)
"""


MEASURES_SQL = """
  CAST(total_price - total_cogs AS DOUBLE) AS gross_profit,
  CAST(total_price - total_cogs AS DOUBLE) - allocated_shipping_cost - allocated_payment_fee
    - allocated_refund AS net_profit,
  CAST(discount_amount AS DOUBLE) + allocated_shipping_cost + allocated_payment_fee
    + allocated_refund AS total_leakage
"""

FACT_ORDER_ITEMS_SQL = f"""
WITH {CLEANED_CTE},
{_lines_sql('c_refunds')},
pr AS (
  SELECT order_id, product_id, sum(refund_amount) AS a, max(reason COLLATE "C") AS reason
  FROM c_refunds GROUP BY order_id, product_id)
SELECT a.order_item_id, a.order_id, a.product_id, a.customer_id, a.order_date AS date_id,
  a.region, a.channel, a.segment, a.country, a.signup_date, a.category, a.subcategory,
  a.product_name, d.discount_type, d.campaign_name, d.discount_rate, pr.reason AS refund_reason,
  a.quantity, a.unit_price, a.gross_revenue, a.discount_amount, a.total_price AS net_revenue,
  a.total_cogs, a.item_weight, a.allocated_shipping_cost, a.allocated_payment_fee,
  a.allocated_refund, CAST(coalesce(pr.a, 0) AS DECIMAL(20,2)) AS refund_amount,
  pr.reason AS refund_reason_direct,
  {MEASURES_SQL.replace('total_price', 'a.total_price').replace('discount_amount', 'a.discount_amount')}
FROM alloc a LEFT JOIN c_discounts d ON d.order_item_id = a.order_item_id
LEFT JOIN pr ON pr.order_id = a.order_id AND pr.product_id = a.product_id
"""


def flat_fact_cte(fan_out: bool = True) -> str:
    """CTEs ending in ``fact``: the flat fact, with or without repeated lines."""
    if fan_out:
        disc = "SELECT order_item_id, discount_type, campaign_name, discount_rate FROM c_discounts"
        refs = "SELECT order_id, product_id, reason AS refund_reason FROM f_refunds"
    else:
        disc = (
            "SELECT order_item_id, discount_type, campaign_name, discount_rate FROM ("
            "SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY discount_id) AS k "
            "FROM c_discounts) WHERE k = 1"
        )
        refs = (
            'SELECT order_id, product_id, max(reason COLLATE "C") AS refund_reason FROM f_refunds '
            "GROUP BY order_id, product_id"
        )
    return f"""
{CLEANED_CTE},
f_refunds AS (SELECT refund_id, order_id, product_id, coalesce(reason, 'Not As Described') AS reason
  FROM c_refunds),
{_lines_sql('c_refunds')},
disc AS ({disc}),
refs AS ({refs}),
fact AS (
  SELECT a.order_id, a.order_item_id, a.customer_id, a.product_id, a.order_date, a.signup_date,
    a.region, a.channel, a.segment, a.country, a.category, a.subcategory, a.product_name,
    CASE WHEN d.discount_type IS NULL OR d.campaign_name IS NULL THEN 'No Discount'
      ELSE d.discount_type END AS discount_type,
    CASE WHEN d.discount_type IS NULL OR d.campaign_name IS NULL THEN 'No Campaign'
      ELSE d.campaign_name END AS campaign_name,
    d.discount_rate, r.refund_reason, a.quantity, a.unit_price, a.gross_revenue,
    a.discount_amount, a.total_price AS net_revenue, a.total_cogs, a.item_weight,
    a.allocated_shipping_cost, a.allocated_payment_fee, a.allocated_refund,
    {MEASURES_SQL.replace('total_price', 'a.total_price').replace('discount_amount', 'a.discount_amount')}
  FROM alloc a LEFT JOIN disc d ON d.order_item_id = a.order_item_id
  LEFT JOIN refs r ON r.order_id = a.order_id AND r.product_id = a.product_id)
"""


FLAT_FACT_SQL = f"WITH {flat_fact_cte(True)} SELECT * FROM fact"
FLAT_FACT_WITHOUT_FANOUT_SQL = f"WITH {flat_fact_cte(False)} SELECT * FROM fact"

RECONCILE_ORDER_FACTS_SQL = f"""
WITH {CLEANED_CTE},
s AS (SELECT order_id, sum(quantity * unit_price) AS g, sum(discount_amount) AS d,
  sum(total_price) AS n FROM c_items WHERE order_id IS NOT NULL GROUP BY order_id),
x AS (
  SELECT o.order_id, o.gross_revenue AS header_gross,
    CAST(coalesce(s.g, 0) AS DECIMAL(22,2)) AS items_gross,
    o.discount_amount AS header_discount, CAST(coalesce(s.d, 0) AS DECIMAL(22,2)) AS items_discount,
    o.net_revenue AS header_net, CAST(coalesce(s.n, 0) AS DECIMAL(22,2)) AS items_net
  FROM c_orders o LEFT JOIN s USING (order_id))
SELECT * FROM x
WHERE header_gross IS DISTINCT FROM items_gross OR header_discount IS DISTINCT FROM items_discount
  OR header_net IS DISTINCT FROM items_net
"""


def _fk_sql(child: str, col: str, parent: str, pcol: str, name: str) -> str:
    return (
        f"SELECT '{name}' AS table_name, 'fk:{col}' AS rule, CAST(count(*) AS BIGINT) AS violations "
        f"FROM {child} c WHERE c.{col} IS NOT NULL AND NOT EXISTS "
        f"(SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col})"
    )


def _pk_sql(table: str, key: str, name: str) -> str:
    return (
        f"SELECT '{name}' AS table_name, 'pk:{key}' AS rule, "
        f"CAST(count(*) - count(DISTINCT {key}) AS BIGINT) AS violations FROM {table}"
    )


AUDIT_CLEANED_LINKS_SQL = f"WITH {CLEANED_CTE} " + " UNION ALL ".join(
    [
        _fk_sql("c_orders", "customer_id", "c_customers", "customer_id", "orders"),
        _fk_sql("c_items", "order_id", "c_orders", "order_id", "order_items"),
        _fk_sql("c_items", "product_id", "c_products", "product_id", "order_items"),
        _fk_sql("c_discounts", "order_item_id", "c_items", "order_item_id", "discounts"),
        _fk_sql("c_refunds", "order_id", "c_orders", "order_id", "refunds"),
        _fk_sql("c_refunds", "product_id", "c_products", "product_id", "refunds"),
    ]
)


def _check(table: str, col: str, cond: str, rule: str | None = None) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{rule or 'check:' + col}' AS rule, "
        f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS violations FROM {table}"
    )


AUDIT_SOURCES_SQL = " UNION ALL ".join(
    [
        _pk_sql("customers", "customer_id", "customers"),
        _pk_sql("products", "product_id", "products"),
        _pk_sql("shop_orders", "order_id", "shop_orders"),
        _pk_sql("order_items", "order_item_id", "order_items"),
        _pk_sql("discounts", "discount_id", "discounts"),
        _pk_sql("refunds", "refund_id", "refunds"),
        _fk_sql("shop_orders", "customer_id", "customers", "customer_id", "shop_orders"),
        _fk_sql("order_items", "order_id", "shop_orders", "order_id", "order_items"),
        _fk_sql("order_items", "product_id", "products", "product_id", "order_items"),
        _fk_sql("discounts", "order_item_id", "order_items", "order_item_id", "discounts"),
        _fk_sql("refunds", "order_id", "shop_orders", "order_id", "refunds"),
        _fk_sql("refunds", "product_id", "products", "product_id", "refunds"),
    ]
    + [
        _check(t, c, f"{c} < 0")
        for t, c in [
            ("shop_orders", "gross_revenue"), ("shop_orders", "discount_amount"),
            ("shop_orders", "net_revenue"), ("shop_orders", "shipping_cost"),
            ("shop_orders", "payment_fee"), ("order_items", "unit_price"),
            ("order_items", "discount_amount"), ("order_items", "total_price"),
            ("products", "cogs"), ("refunds", "refund_amount"),
        ]
    ]
    + [
        _check("order_items", "quantity", "quantity <= 0"),
        _check("discounts", "discount_rate", "discount_rate < 0 OR discount_rate > 1"),
        _check("products", "cogs", "cogs IS NULL", "required:cogs"),
    ]
    + [
        _check(t, c, f"length({c}) > {n}")
        for t, c, n in [
            ("customers", "segment", 20), ("customers", "country", 50),
            ("products", "product_name", 100), ("products", "category", 50),
            ("products", "subcategory", 50), ("shop_orders", "region", 50),
            ("shop_orders", "channel", 50), ("discounts", "discount_type", 50),
            ("discounts", "campaign_name", 100), ("refunds", "reason", 100),
        ]
    ]
)

STAGE_SOURCES_SQL = f"""
WITH {CLEANED_CTE}
SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM c_customers
UNION ALL SELECT 'products', count(*) FROM c_products
UNION ALL SELECT 'orders', count(*) FROM c_orders
UNION ALL SELECT 'order_items', count(*) FROM c_items
UNION ALL SELECT 'discounts', count(*) FROM c_discounts
UNION ALL SELECT 'refunds', count(*) FROM c_refunds
"""


def _mart_cte() -> str:
    rest = FACT_ORDER_ITEMS_SQL.strip()[len("WITH "):]
    head, _, select = rest.partition("\nSELECT a.order_item_id")
    return (
        f"{head},\nfoi AS (SELECT a.order_item_id{select}),\n"
        "fo AS (SELECT order_id, customer_id, order_date AS date_id FROM c_orders),\n"
        "dd AS (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), "
        "INTERVAL 1 DAY)) AS DATE) AS date_id FROM c_orders)"
    )


PUBLISH_STAR_SCHEMA_SQL = f"""
WITH {_mart_cte()}
SELECT 'dim_customers' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM c_customers
UNION ALL SELECT 'dim_products', count(*) FROM c_products
UNION ALL SELECT 'dim_dates', count(*) FROM dd
UNION ALL SELECT 'fact_orders', count(*) FROM fo
UNION ALL SELECT 'fact_order_items', count(*) FROM foi
"""

AUDIT_MART_SQL = f"WITH {_mart_cte()} " + " UNION ALL ".join(
    [
        _pk_sql("c_customers", "customer_id", "dim_customers"),
        _pk_sql("c_products", "product_id", "dim_products"),
        _pk_sql("dd", "date_id", "dim_dates"),
        _pk_sql("fo", "order_id", "fact_orders"),
        _pk_sql("foi", "order_item_id", "fact_order_items"),
        _fk_sql("fo", "customer_id", "c_customers", "customer_id", "fact_orders"),
        _fk_sql("fo", "date_id", "dd", "date_id", "fact_orders"),
        _fk_sql("foi", "order_id", "fo", "order_id", "fact_order_items"),
        _fk_sql("foi", "product_id", "c_products", "product_id", "fact_order_items"),
        _fk_sql("foi", "customer_id", "c_customers", "customer_id", "fact_order_items"),
        _fk_sql("foi", "date_id", "dd", "date_id", "fact_order_items"),
    ]
)

UNSUPPORTED_REFUNDS_SQL = """
WITH charged AS (SELECT order_id, product_id, sum(quantity * unit_price - discount_amount) AS charged,
    count(*) = count(quantity * unit_price - discount_amount) AS known
  FROM order_items GROUP BY ALL),
refunded AS (SELECT order_id, product_id, coalesce(sum(refund_amount), 0) AS refunded FROM refunds GROUP BY ALL),
issues AS (
SELECT refund_id, 'unknown_order' AS issue FROM refunds
  WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL SELECT refund_id, 'product_not_ordered' FROM refunds r
  WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = r.order_id AND i.product_id = r.product_id)
UNION ALL SELECT refund_id, 'before_order' FROM refunds r
  JOIN (SELECT order_id, min(order_date) AS ordered FROM shop_orders GROUP BY order_id) o USING (order_id) WHERE refund_date < ordered
UNION ALL SELECT refund_id, 'above_price' FROM refunds JOIN charged USING (order_id, product_id)
  JOIN refunded USING (order_id, product_id) WHERE known AND refunded > charged)
SELECT refund_id, order_id, product_id, refund_amount, issue FROM issues JOIN refunds USING (refund_id)
"""


def _money(*columns: str) -> dict[str, str]:
    return {f"check:{c}": f"{c} < 0" for c in columns}


def _length(limit: int, *columns: str) -> dict[str, str]:
    return {f"length:{c}": f"length({c}) > {limit}" for c in columns}


def _link(column: str, parent: str) -> dict[str, str]:
    return {f"fk:{column}": f"{column} IS NOT NULL AND {column} NOT IN (SELECT id FROM ok_{parent})"}


def _judged(table: str, key: str, rules: dict[str, str]) -> str:
    """Two common table expressions: the rules broken by rows of a table, and accepted keys."""
    broken = " UNION ".join(f"SELECT {key} AS id, '{rule}' AS rule FROM {table} WHERE {test}" for rule, test in rules.items())
    return f"bad_{table} AS ({broken}), ok_{table} AS (SELECT DISTINCT {key} AS id FROM {table} WHERE {key} NOT IN (SELECT id FROM bad_{table}))"


_CONFLICTS = "order_id IN (SELECT order_id FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY order_id HAVING count(*) > 1)"

_ALL_JUDGED = {
    "customers": ("customer_id", _length(20, "segment") | _length(50, "country")),
    "products": (
        "product_id",
        _money("cogs") | {"required:cogs": "cogs IS NULL"} | _length(100, "product_name") | _length(50, "category", "subcategory"),
    ),
    "shop_orders": (
        "order_id",
        _money("gross_revenue", "discount_amount", "net_revenue", "shipping_cost", "payment_fee")
        | _length(50, "region", "channel")
        | _link("customer_id", "customers")
        | {"pk:order_id": _CONFLICTS},
    ),
    "order_items": (
        "order_item_id",
        _money("unit_price", "discount_amount", "total_price")
        | {"check:quantity": "quantity <= 0"}
        | _link("order_id", "shop_orders")
        | _link("product_id", "products"),
    ),
    "discounts": (
        "discount_id",
        {"check:discount_rate": "discount_rate < 0 OR discount_rate > 1"}
        | _length(50, "discount_type")
        | _length(100, "campaign_name")
        | _link("order_item_id", "order_items"),
    ),
    "refunds": (
        "refund_id",
        _money("refund_amount") | _length(100, "reason") | _link("order_id", "shop_orders") | _link("product_id", "products"),
    ),
}

LOAD_VALID_SOURCES_SQL = (
    f"WITH {', '.join(_judged(table, key, rules) for table, (key, rules) in _ALL_JUDGED.items())} "
    + " UNION ALL ".join(f"SELECT '{table}' AS table_name, id AS row_id, rule FROM bad_{table}" for table in _ALL_JUDGED)
)
