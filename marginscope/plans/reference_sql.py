"""Reference SQL (DuckDB dialect) for the analyses, drill-downs and reports,
over the source tables registered as views under their names.  Each statement
rebuilds the flat fact with common table expressions and then states the
query's result; the tests compare them with the Spark jobs.
"""

from __future__ import annotations

from marginscope.operators.reference_sql import CLEANED_CTE, flat_fact_cte, pct_sql, ratio_sql, round2_sql

R = round2_sql
FACT = flat_fact_cte(True)
RATE = pct_sql("sum(total_leakage)", "sum(gross_revenue)")


def _over_fact(body: str, extra_cte: str = "") -> str:
    return f"WITH {FACT}{extra_cte}\n{body}"


LEAKAGE_TOTAL_SQL = _over_fact(
    f"SELECT {R('sum(total_leakage)')} AS total_leakage, {R(RATE)} AS leakage_rate FROM fact"
)

_COMMERCIAL = "sum(CAST(discount_amount AS DOUBLE) + allocated_refund)"
_OPERATIONAL = "sum(allocated_shipping_cost + allocated_payment_fee)"


def _by_type(where: str = "") -> str:
    return _over_fact(
        f"SELECT {R(_COMMERCIAL)} AS commercial_leakage, {R(_OPERATIONAL)} AS operational_leakage, "
        f"{R(pct_sql(_COMMERCIAL, 'sum(gross_revenue)'))} AS commercial_leakage_pct, "
        f"{R(pct_sql(_OPERATIONAL, 'sum(gross_revenue)'))} AS operational_leakage_pct "
        f"FROM fact {where}"
    )


LEAKAGE_BY_TYPE_SQL = _by_type()
CHANNEL_LEAKAGE_BY_TYPE_SQL = _by_type("WHERE channel = 'Mobile'")

LEAKAGE_BY_QUARTER_SQL = _over_fact(
    f"""SELECT quarter, total_leakage,
  lag(total_leakage) OVER (ORDER BY quarter ASC NULLS LAST) AS prev_leakage, leakage_rate,
  lag(leakage_rate) OVER (ORDER BY quarter ASC NULLS LAST) AS prev_leakage_rate,
  {R('leakage_rate - lag(leakage_rate) OVER (ORDER BY quarter ASC NULLS LAST)')} AS leakage_change
FROM q ORDER BY quarter""",
    f""",
q AS (SELECT CAST(quarter(order_date) AS INT) AS quarter, {R('sum(total_leakage)')} AS total_leakage,
  {R(RATE)} AS leakage_rate FROM fact GROUP BY 1)""",
)


def _ranked(key: str, value_expr: str, out_value: str, order: str, rank_name: str = "rank",
            where: str = "", extra: str = "") -> str:
    return _over_fact(
        f"""SELECT {key}, {R(value_expr)} AS {out_value}, {R(RATE)} AS leakage_rate{extra},
  CAST(rank() OVER (ORDER BY {value_expr} {order}) AS BIGINT) AS {rank_name}
FROM fact {where} GROUP BY {key}"""
    )


LEAKAGE_BY_CHANNEL_SQL = _ranked("channel", "sum(total_leakage)", "channel_leakage", "DESC NULLS FIRST")
PROFIT_BY_REGION_SQL = _ranked("region", "sum(net_profit)", "region_profit", "ASC NULLS LAST")

LEAKAGE_BY_SEGMENT_SQL = _over_fact(
    f"""SELECT segment, {R(RATE)} AS leakage_rate,
  {R(ratio_sql('sum(total_leakage)', 'count(DISTINCT order_id)'))} AS avg_leakage_per_order,
  CAST(rank() OVER (ORDER BY {RATE} DESC NULLS FIRST) AS BIGINT) AS leakage_rank
FROM fact GROUP BY segment"""
)


def _refund_profile(key: str, value_name: str, rank_name: str, where: str = "",
                    with_items: bool = True, extra: str = "") -> str:
    items = "CAST(count(*) AS BIGINT) AS total_items, " if with_items else ""
    return _over_fact(
        f"""SELECT {key}, {items}CAST(count(*) FILTER (WHERE allocated_refund > 0) AS BIGINT) AS refunds_count,
  {R('sum(allocated_refund)')} AS {value_name},
  {R(ratio_sql('count(*) FILTER (WHERE allocated_refund > 0)', 'count(*)'))} AS refund_rate{extra},
  CAST(rank() OVER (ORDER BY sum(allocated_refund) DESC NULLS FIRST) AS BIGINT) AS {rank_name}
FROM fact {where} GROUP BY {key}"""
    )


REFUNDS_BY_CATEGORY_SQL = _refund_profile("category", "total_refund_amount", "refund_rank")
REFUNDS_BY_SUBCATEGORY_SQL = _refund_profile(
    "subcategory", "total_refund_value", "rank", "WHERE category = 'Clothing'"
)
REFUNDS_BY_PRODUCT_SQL = _refund_profile(
    "product_name", "total_refund_value", "rank", "WHERE category = 'Clothing' AND subcategory = 'C'"
)
REFUNDS_BY_REGION_SEGMENT_SQL = _refund_profile(
    "region, segment, refund_reason", "total_refund_value", "rank", "WHERE category = 'Clothing'",
    with_items=False,
)
CHANNEL_SEGMENTS_SQL = _refund_profile(
    "segment", "total_refund_value", "rank", "WHERE channel = 'Mobile'",
    extra=f", {R(RATE)} AS leakage_rate_pct",
)

_RATIO = "CASE WHEN sum(gross_profit) > 0 THEN CAST(sum(discount_amount) AS DOUBLE) / sum(gross_profit) END"
CAMPAIGN_MARGIN_SQL = _over_fact(
    f"""SELECT campaign_name, {R('sum(discount_amount)')} AS discount_total,
  {R('sum(gross_profit)')} AS gross_profit_total, {R(_RATIO)} AS discount_to_profit_ratio,
  CAST(rank() OVER (ORDER BY {_RATIO} DESC NULLS FIRST) AS BIGINT) AS campaign_rank
FROM fact GROUP BY campaign_name"""
)

_BUCKETS = """,
per_order AS (SELECT order_id, sum(discount_amount) AS d, sum(gross_revenue) AS revenue,
  sum(quantity) AS quantity, sum(net_profit) AS net_profit FROM fact GROUP BY order_id),
b AS (SELECT *, CASE
    WHEN revenue IS NULL OR revenue = 0 OR d IS NULL THEN 'Low'
    WHEN (revenue > 0 AND d < 0.1 * revenue) OR (revenue < 0 AND d > 0.1 * revenue) THEN 'Low'
    WHEN (revenue > 0 AND d < 0.3 * revenue) OR (revenue < 0 AND d > 0.3 * revenue) THEN 'Medium'
    ELSE 'High' END AS discount_bucket FROM per_order)"""

DISCOUNT_BUCKETS_SQL = _over_fact(
    f"""SELECT discount_bucket, {R('avg(quantity)')} AS avg_quantity,
  CAST(sum(revenue) AS DECIMAL(30,2)) AS total_revenue, {R('avg(revenue)')} AS avg_revenue_per_order
FROM b GROUP BY discount_bucket ORDER BY discount_bucket""",
    _BUCKETS,
)

PROFIT_BY_DISCOUNT_BUCKET_SQL = _over_fact(
    f"""SELECT discount_bucket, CAST(count(*) AS BIGINT) AS orders, {R('sum(net_profit)')} AS net_profit
FROM b GROUP BY discount_bucket ORDER BY discount_bucket""",
    _BUCKETS,
)

SEGMENT_PROFITABILITY_SQL = _over_fact(
    f"""SELECT segment, CASE WHEN sum(net_profit) > 0 THEN 'Profitable'
    WHEN sum(net_profit) = 0 THEN 'Breakeven' ELSE 'Unprofitable' END AS profitability_tier,
  {R('sum(net_profit)')} AS profit_per_segment
FROM fact GROUP BY segment ORDER BY sum(net_profit) ASC NULLS LAST"""
)

LOSS_MAKING_PRODUCTS_SQL = _over_fact(
    f"""SELECT product_name, CASE WHEN s = 0 THEN 'Breakeven' ELSE 'Unprofitable' END AS profitability_tier,
  {R('s')} AS product_profit, CAST(rank() OVER (ORDER BY s ASC) AS BIGINT) AS rank
FROM (SELECT product_name, sum(gross_profit) AS s FROM fact GROUP BY product_name) WHERE s <= 0
ORDER BY s""",
)

_MONTHS = (
    "(12 * (year(order_date) - year(signup_date)) + month(order_date) - month(signup_date) "
    "- CASE WHEN day(order_date) < day(signup_date) THEN 1 ELSE 0 END)"
)
LEAKAGE_BY_TENURE_SQL = _over_fact(
    f"""SELECT CAST({_MONTHS} % 12 AS INT) AS months_since_signup,
  CAST(count(DISTINCT order_id) AS BIGINT) AS orders, {R(RATE)} AS leakage_rate,
  {R('sum(total_leakage)')} AS total_leakage
FROM fact WHERE order_date >= signup_date GROUP BY 1 ORDER BY 1"""
)

_PARETO = """,
ol AS (SELECT order_id, sum(total_leakage) AS L FROM fact GROUP BY order_id),
tot AS (SELECT count(*) AS n, sum(L) AS s FROM ol),
r AS (SELECT order_id, L,
  CASE WHEN (SELECT s FROM tot) <> 0 THEN 100.0 * sum(L) OVER (ORDER BY round(L, 6) DESC NULLS FIRST
    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / (SELECT s FROM tot) END AS run,
  row_number() OVER (ORDER BY round(L, 6) DESC NULLS FIRST, order_id) AS rk FROM ol),
top AS (SELECT * FROM r WHERE round(CAST(run AS DECIMAL(38,9)), 2) <= 80)"""

LEAKAGE_PARETO_SQL = _over_fact(
    f"""SELECT order_id, {R('L')} AS total_leakage, {R('run')} AS running_leakage_pct,
  CAST(rk AS BIGINT) AS order_rank, {R('100.0 * rk / (SELECT n FROM tot)')} AS pct_of_orders
FROM top ORDER BY rk""",
    _PARETO,
)

PARETO_SUMMARY_SQL = _over_fact(
    f"""SELECT CAST(count(*) AS BIGINT) AS top_orders,
  {R('100.0 * count(*) / (SELECT n FROM tot)')} AS pct_of_orders,
  {R('coalesce(sum(L), 0)')} AS top_leakage,
  {R(pct_sql('coalesce(sum(L), 0)', '(SELECT s FROM tot)'))} AS pct_of_leakage
FROM top""",
    _PARETO,
)


def _reasons(where: str, denominator: str) -> str:
    return _over_fact(
        f"""SELECT reason, refund_count, total_refund_value,
  {R(f'100.0 * refund_count / {denominator}')} AS reason_pct
FROM (SELECT refund_reason AS reason, CAST(count(*) AS BIGINT) AS refund_count,
  {R('sum(allocated_refund)')} AS total_refund_value FROM fact
  WHERE allocated_refund > 0 AND {where} GROUP BY refund_reason)
ORDER BY refund_count DESC"""
    )


SUBCATEGORY_REFUND_REASONS_SQL = _reasons(
    "category = 'Clothing' AND subcategory = 'C'", "count(*) OVER ()"
)
CHANNEL_REFUND_REASONS_SQL = _reasons(
    "channel = 'Mobile' AND category = 'Electronics'", "sum(refund_count) OVER ()"
)

CHANNEL_CATEGORIES_SQL = _over_fact(
    f"""SELECT category, {R('sum(total_leakage)')} AS total_leakage, {R(RATE)} AS leakage_rate,
  CAST(rank() OVER (ORDER BY {RATE} DESC NULLS FIRST) AS BIGINT) AS leakage_rank
FROM fact WHERE channel = 'Mobile' GROUP BY category"""
)

DISCOUNTS_VS_REFUNDS_SQL = _over_fact(
    f"""SELECT {R('sum(discount_amount)')} AS total_discounts, {R('sum(allocated_refund)')} AS total_refunds,
  {R(pct_sql('sum(discount_amount)', 'sum(gross_revenue)'))} AS discount_rate_pct,
  {R(pct_sql('sum(allocated_refund)', 'sum(gross_revenue)'))} AS refund_rate_pct
FROM fact WHERE channel = 'Mobile' AND category = 'Electronics'"""
)

REVENUE_WATERFALL_SQL = _over_fact(
    f"""SELECT step, {R('amount')} AS amount, {R(pct_sql('amount', 'g'))} AS pct_of_gross,
  {R(f"CASE WHEN is_loss THEN {pct_sql('amount', 'l')} END")} AS pct_of_leakage
FROM (
  SELECT 0 AS i, 'gross_revenue' AS step, g AS amount, false AS is_loss, g, l FROM s
  UNION ALL SELECT 1, 'discounts', d, true, g, l FROM s
  UNION ALL SELECT 2, 'shipping', sh, true, g, l FROM s
  UNION ALL SELECT 3, 'payment_fees', f, true, g, l FROM s
  UNION ALL SELECT 4, 'refunds', r, true, g, l FROM s
  UNION ALL SELECT 5, 'revenue_kept', g - l, false, g, l FROM s)
ORDER BY i""",
    """,
s0 AS (SELECT CAST(sum(gross_revenue) AS DOUBLE) AS g, CAST(sum(discount_amount) AS DOUBLE) AS d,
  sum(allocated_shipping_cost) AS sh, sum(allocated_payment_fee) AS f, sum(allocated_refund) AS r
  FROM fact),
s AS (SELECT *, coalesce(d, 0) + coalesce(sh, 0) + coalesce(f, 0) + coalesce(r, 0) AS l FROM s0)""",
)

REFUND_VALUE_SHARE_SQL = _over_fact(
    f"""SELECT refund_reason, {R('v')} AS refund_value, {R(pct_sql('v', 'sum(v) OVER ()'))} AS value_pct
FROM (SELECT refund_reason, sum(allocated_refund) AS v FROM fact
  WHERE category = 'Clothing' AND subcategory = 'C' AND allocated_refund > 0 GROUP BY refund_reason)"""
)

RECOVERY_ESTIMATES_SQL = _over_fact(
    f"""SELECT action, {R('base')} AS base, factor, {R('base * factor')} AS recovery,
  CAST(NULL AS DOUBLE) AS new_leakage_rate
FROM (
  SELECT 0 AS i, 'fix_descriptions' AS action, fix AS base, 0.5 AS factor FROM b
  UNION ALL SELECT 1, 'discount_governance', disc, 0.25 FROM b
  UNION ALL SELECT 2, 'new_customer_onboarding', newc, 0.015 FROM b
  UNION ALL SELECT 3, 'top_orders', topl, 0.1 FROM b)
UNION ALL
SELECT 'total', {R('leak')}, NULL, {R('rec')}, {R(pct_sql('leak - rec', 'gross'))} FROM
  (SELECT leak, gross, coalesce(fix, 0) * 0.5 + coalesce(disc, 0) * 0.25 + coalesce(newc, 0) * 0.015
    + coalesce(topl, 0) * 0.1 AS rec FROM b)""",
    _PARETO + """,
b AS (SELECT
  sum(allocated_refund) FILTER (WHERE refund_reason = 'Not As Described' AND allocated_refund > 0
    AND ((category = 'Clothing' AND subcategory = 'C') OR (channel = 'Mobile' AND category = 'Electronics'))) AS fix,
  CAST(sum(discount_amount) AS DOUBLE) AS disc,
  CAST(sum(gross_revenue) FILTER (WHERE segment = 'New') AS DOUBLE) AS newc,
  (SELECT sum(L) FROM top) AS topl,
  sum(total_leakage) AS leak, sum(gross_revenue) AS gross FROM fact)""",
)

LEAKAGE_BY_COHORT_SQL = _over_fact(
    f"""SELECT CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month,
  CAST(count(DISTINCT order_id) AS BIGINT) AS orders, {R(RATE)} AS leakage_rate,
  {R('sum(total_leakage)')} AS total_leakage
FROM fact GROUP BY 1 ORDER BY 1 NULLS FIRST"""
)

LEAKAGE_DENSE_RANK_SQL = _over_fact(
    f"""SELECT channel, {R('sum(total_leakage)')} AS total_leakage,
  CAST(dense_rank() OVER (ORDER BY sum(total_leakage) DESC NULLS FIRST) AS BIGINT) AS dense_rank
FROM fact GROUP BY channel"""
)

LEAKAGE_RATE_BY_DIMENSION_SQL = _over_fact(
    f"""SELECT dimension, value, {R('s')} AS total_leakage, {R('r')} AS leakage_rate,
  CAST(rank() OVER (PARTITION BY dimension ORDER BY r DESC NULLS FIRST) AS BIGINT) AS rate_rank
FROM (
  SELECT 'channel' AS dimension, channel AS value, sum(total_leakage) AS s, {RATE} AS r FROM fact GROUP BY channel
  UNION ALL
  SELECT 'region', region, sum(total_leakage), {RATE} FROM fact GROUP BY region
  UNION ALL
  SELECT 'segment', segment, sum(total_leakage), {RATE} FROM fact GROUP BY segment)"""
)

LEAKAGE_BY_YEAR_QUARTER_SQL = _over_fact(
    f"""SELECT year, quarter, total_leakage,
  lag(total_leakage) OVER w AS prev_leakage, leakage_rate,
  lag(leakage_rate) OVER w AS prev_leakage_rate,
  {R('leakage_rate - lag(leakage_rate) OVER w')} AS leakage_change
FROM q WINDOW w AS (ORDER BY year ASC NULLS LAST, quarter ASC NULLS LAST)""",
    f""",
q AS (SELECT CAST(year(order_date) AS INT) AS year, CAST(quarter(order_date) AS INT) AS quarter,
  {R('sum(total_leakage)')} AS total_leakage, {R(RATE)} AS leakage_rate FROM fact GROUP BY 1, 2)""",
)

SUBCATEGORY_REFUND_SHARE_SQL = _over_fact(
    f"""SELECT subcategory, {R('v')} AS refund_value, {R(pct_sql('v', 'sum(v) OVER ()'))} AS value_pct
FROM (SELECT subcategory, sum(allocated_refund) AS v FROM fact
  WHERE category = 'Clothing' AND allocated_refund > 0 GROUP BY subcategory)"""
)

REFUND_MATRIX_SQL = _over_fact(
    f"""SELECT category,
  {R("sum(allocated_refund) FILTER (WHERE segment = 'New')")} AS "New",
  {R("sum(allocated_refund) FILTER (WHERE segment = 'Returning')")} AS "Returning",
  {R("sum(allocated_refund) FILTER (WHERE segment = 'VIP')")} AS "VIP",
  {R("sum(allocated_refund) FILTER (WHERE segment = 'Loyal-Member')")} AS "Loyal-Member",
  {R("sum(allocated_refund) FILTER (WHERE segment NOT IN ('New', 'Returning', 'VIP', 'Loyal-Member'))")} AS "Other",
  {R("sum(allocated_refund) FILTER (WHERE segment IS NULL)")} AS "No Segment"
FROM fact GROUP BY category"""
)

REFUND_REASON_MATRIX_SQL = _over_fact(
    f"""SELECT category, refund_reason, refund_count, {R('v')} AS refund_value,
  {R(pct_sql('v', 'sum(v) OVER (PARTITION BY category)'))} AS category_value_pct
FROM (SELECT category, refund_reason, count(*) AS refund_count, sum(allocated_refund) AS v
  FROM fact WHERE allocated_refund > 0 GROUP BY category, refund_reason)"""
)

REFRESH_FACT_MONTH_SQL = _over_fact(
    "SELECT * FROM fact WHERE order_date >= DATE '2024-11-01' AND order_date < DATE '2024-12-01'"
)

LINES = flat_fact_cte(False)

_SUMMED = (
    "count(DISTINCT order_id) AS orders, CAST(sum(gross_revenue) AS DECIMAL(30,2)) AS gross_revenue, "
    "CAST(sum(discount_amount) AS DECIMAL(20,2)) AS discount_amount, sum(allocated_shipping_cost) AS allocated_shipping_cost, "
    "sum(allocated_payment_fee) AS allocated_payment_fee, sum(allocated_refund) AS allocated_refund, "
    f"sum(total_leakage) AS total_leakage, sum(net_profit) AS net_profit, {RATE} AS leakage_rate"
)


def _subset(labels: list[str]) -> str:
    columns = ", ".join(c if c in labels else f"CAST(NULL AS VARCHAR) AS {c}" for c in ("channel", "region", "segment", "category"))
    group = f"GROUP BY {', '.join(labels)}" if labels else ""
    return f"SELECT '{','.join(labels)}' AS grouped_by, {columns}, {_SUMMED} FROM fact {group}"


LEAKAGE_CUBE_SQL = _over_fact(
    " UNION ALL ".join(
        _subset([c for k, c in enumerate(("channel", "region", "segment", "category")) if chosen >> k & 1]) for chosen in range(16)
    )
)

_SHARES = {
    "margin": "net_profit",
    "discount": "discount_amount",
    "goods": "total_cogs",
    "shipping": "allocated_shipping_cost",
    "fee": "allocated_payment_fee",
    "refund": "allocated_refund",
}

MARGIN_BRIDGE_SQL = f"""WITH {LINES},
q AS (SELECT CAST(year(order_date) AS INT) AS year, CAST(quarter(order_date) AS INT) AS quarter, count(DISTINCT order_id) AS orders,
  {', '.join(f"{pct_sql(f'sum({column})', 'sum(gross_revenue)')} AS {part}" for part, column in _SHARES.items())}
  FROM fact WHERE net_profit IS NOT NULL GROUP BY 1, 2)
SELECT year, quarter, orders, orders - lag(orders) OVER w AS orders_change, margin AS net_margin_pct,
  {', '.join(f'{part} - lag({part}) OVER w AS {part}_change' for part in _SHARES)}
FROM q WINDOW w AS (PARTITION BY year IS NULL ORDER BY year, quarter)"""

CUSTOMER_PROFITABILITY_SQL = f"""WITH {LINES}
SELECT c.customer_id, c.segment, count(DISTINCT f.order_id) AS orders, min(f.order_date) AS first_order, max(f.order_date) AS last_order,
  CAST(sum(f.gross_revenue) AS DECIMAL(30,2)) AS gross_revenue, sum(f.total_leakage) AS total_leakage, sum(f.net_profit) AS net_profit,
  {pct_sql('sum(f.total_leakage)', 'sum(f.gross_revenue)')} AS leakage_rate
FROM c_customers c LEFT JOIN fact f USING (customer_id) GROUP BY c.customer_id, c.segment"""

COHORT_RETENTION_SQL = f"""WITH {LINES},
o AS (SELECT *, date_trunc('month', order_date) AS m, min(date_trunc('month', order_date)) OVER (PARTITION BY customer_id) AS c
  FROM fact WHERE order_date IS NOT NULL),
g AS (SELECT c, segment, count(DISTINCT customer_id) AS customers FROM o GROUP BY ALL),
months AS (SELECT g.*, k FROM g, unnest(range(0, 1 + date_diff('month', c, (SELECT max(m) FROM o)))) AS t(k)),
s AS (SELECT c, segment, date_diff('month', c, m) AS k, count(DISTINCT customer_id) AS active, sum(net_profit) AS profit,
  {RATE} AS leakage_rate FROM o GROUP BY ALL)
SELECT CAST(months.c AS DATE) AS cohort_month, months.segment, months.k AS months_later, customers,
  coalesce(active, 0) AS active_customers, 100.0 * coalesce(active, 0) / customers AS retention_pct, leakage_rate,
  coalesce(sum(profit) OVER (PARTITION BY months.c, months.segment ORDER BY months.k), 0) AS cumulative_profit
FROM months LEFT JOIN s ON s.c = months.c AND s.k = months.k AND s.segment IS NOT DISTINCT FROM months.segment"""

DISCOUNT_LIFT_SQL = f"""WITH {LINES},
l AS (SELECT *, date_trunc('month', order_date) AS m FROM fact
  WHERE quantity IS NOT NULL AND discount_amount IS NOT NULL AND gross_profit IS NOT NULL),
b AS (SELECT product_id, m, avg(quantity) AS q, avg(gross_profit) AS p FROM l WHERE discount_amount = 0 GROUP BY ALL)
SELECT campaign_name,
  CASE WHEN gross_revenue = 0 OR 10 * discount_amount * sign(gross_revenue) < abs(gross_revenue) THEN 'Low'
    WHEN 10 * discount_amount * sign(gross_revenue) < 3 * abs(gross_revenue) THEN 'Medium' ELSE 'High' END AS discount_bucket,
  count(*) AS lines, count(b.q) AS matched_lines, sum(quantity) FILTER (WHERE b.q IS NOT NULL) AS quantity,
  sum(b.q) AS expected_quantity, sum(gross_profit) FILTER (WHERE b.q IS NOT NULL) AS gross_profit, sum(b.p) AS expected_profit
FROM l LEFT JOIN b ON b.product_id = l.product_id AND b.m = l.m WHERE discount_amount > 0 GROUP BY ALL"""

REFUND_ROOT_CAUSES_SQL = _over_fact(
    " UNION ALL ".join(
        f"""SELECT '{label}' AS slice_type, category, {label} AS slice_value, refund_reason, sum(allocated_refund) AS refund_value,
  100 * sum(allocated_refund) / sum(sum(allocated_refund)) OVER (PARTITION BY category, {label}) AS value_pct
FROM fact WHERE allocated_refund > 0 GROUP BY category, {label}, refund_reason"""
        for label in ("channel", "subcategory")
    )
)

REFUND_FORECAST_SQL = f"""WITH {CLEANED_CTE},
o AS (SELECT order_id, gross_revenue, date_trunc('month', order_date) AS m FROM c_orders WHERE order_date <= DATE '2024-12-31'),
p AS (SELECT m, greatest(0, date_diff('month', m, refund_date)) AS delay, refund_amount
  FROM o JOIN c_refunds USING (order_id) WHERE refund_date <= DATE '2024-12-31'),
months AS (SELECT m, date_diff('month', m, DATE '2024-12-31') AS age, coalesce(sum(gross_revenue), 0) AS gross FROM o GROUP BY m),
c AS (SELECT m, age, k, coalesce((SELECT sum(refund_amount) FROM p WHERE p.m = months.m AND delay <= k), 0) AS paid
  FROM months, unnest(range(0, age + 1)) AS t(k)),
f AS (SELECT a.k, CASE WHEN sum(a.paid) = 0 THEN 1 ELSE CAST(sum(b.paid) AS DOUBLE) / CAST(sum(a.paid) AS DOUBLE) END AS factor
  FROM c a JOIN c b ON b.m = a.m AND b.k = a.k + 1 GROUP BY a.k),
e AS (SELECT months.*, paid, CAST(paid AS DOUBLE) * coalesce((SELECT product(factor) FROM f WHERE f.k >= months.age), 1) AS expected
  FROM months JOIN c ON c.m = months.m AND c.k = months.age)
SELECT CAST(m AS DATE) AS order_month, age, CAST(gross AS DECIMAL(22,2)) AS gross_revenue, CAST(paid AS DECIMAL(20,2)) AS refunds_so_far,
  expected AS expected_refunds, {pct_sql('expected', 'gross')} AS expected_rate FROM e"""
