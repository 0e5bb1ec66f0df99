"""Reference SQL (DuckDB dialect) for the final state of the order-header
stream: the same per-day figures computed over the whole table at once."""

DAILY_ORDER_LEAKAGE_SQL = """
WITH d AS (SELECT DISTINCT * FROM shop_orders),
k AS (SELECT * FROM d WHERE order_id IN (SELECT order_id FROM d GROUP BY order_id HAVING count(*) = 1)
  AND NOT coalesce(gross_revenue < 0, false) AND NOT coalesce(net_revenue < 0, false)
  AND NOT coalesce(net_revenue <> gross_revenue - discount_amount, false))
SELECT order_date, CAST(count(*) AS BIGINT) AS orders,
  CAST(sum(gross_revenue) AS DECIMAL(22,2)) AS gross_revenue,
  CAST(sum(discount_amount + shipping_cost + payment_fee) AS DECIMAL(22,2)) AS header_leakage
FROM k GROUP BY order_date
"""
