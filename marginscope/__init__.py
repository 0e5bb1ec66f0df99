"""marginscope: where an online shop loses money after the sale, and preparation of web text.

The library audits and cleans six raw shop tables (customers, products, orders,
order lines, discounts, refunds), spreads order-level costs and refunds over
order lines, builds an item-level profitability fact and a star schema, and
answers where revenue is lost after the sale.  Every operator is a plain
function from DataFrames to a DataFrame built from Spark's own functions, so
Catalyst plans it and the work runs on the executors.
"""

__version__ = "0.1.0"
