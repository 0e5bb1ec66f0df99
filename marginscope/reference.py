"""Index of reference SQL statements by job name (DuckDB dialect, over the
source tables registered as views under their names)."""

from __future__ import annotations

from marginscope.operators import reference_sql as ops
from marginscope.plans import reference_sql as plans
from marginscope.streaming import reference_sql as stream


def reference_statements() -> dict[str, str]:
    """Job name -> SQL that states its result."""
    return {
        "clean_orders": ops.CLEAN_ORDERS_SQL,
        "quarantined_orders": ops.QUARANTINED_ORDERS_SQL,
        "repair_item_totals": ops.REPAIR_ITEM_TOTALS_SQL,
        "clean_products": ops.CLEAN_PRODUCTS_SQL,
        "clean_customers": ops.CLEAN_CUSTOMERS_SQL,
        "clean_discounts": ops.CLEAN_DISCOUNTS_SQL,
        "clean_refunds": ops.CLEAN_REFUNDS_SQL,
        "orders_without_lines": ops.ORDERS_WITHOUT_LINES_SQL,
        "check_order_revenue": ops.CHECK_ORDER_REVENUE_SQL,
        "check_item_totals": ops.CHECK_ITEM_TOTALS_SQL,
        "check_orphan_items": ops.CHECK_ORPHAN_ITEMS_SQL,
        "check_item_ranges": ops.CHECK_ITEM_RANGES_SQL,
        "check_duplicates": ops.CHECK_DUPLICATES_SQL,
        "load_valid_sources": ops.LOAD_VALID_SOURCES_SQL,
        "unsupported_refunds": ops.UNSUPPORTED_REFUNDS_SQL,
        "audit_sources": ops.AUDIT_SOURCES_SQL,
        "audit_cleaned_links": ops.AUDIT_CLEANED_LINKS_SQL,
        "reconcile_order_facts": ops.RECONCILE_ORDER_FACTS_SQL,
        "order_totals": ops.ORDER_TOTALS_SQL,
        "refund_totals": ops.REFUND_TOTALS_SQL,
        "product_refunds": ops.PRODUCT_REFUNDS_SQL,
        "allocate_costs": ops.ALLOCATE_COSTS_SQL,
        "flat_fact_without_fanout": ops.FLAT_FACT_WITHOUT_FANOUT_SQL,
        "build_flat_fact": ops.FLAT_FACT_SQL,
        "stage_sources": ops.STAGE_SOURCES_SQL,
        "dim_customers": ops.DIM_CUSTOMERS_SQL,
        "dim_products": ops.DIM_PRODUCTS_SQL,
        "dim_dates": ops.DIM_DATES_SQL,
        "fact_orders": ops.FACT_ORDERS_SQL,
        "fact_order_items": ops.FACT_ORDER_ITEMS_SQL,
        "publish_star_schema": ops.PUBLISH_STAR_SCHEMA_SQL,
        "audit_mart": ops.AUDIT_MART_SQL,
        "refresh_fact_month": plans.REFRESH_FACT_MONTH_SQL,
        "refund_matrix": plans.REFUND_MATRIX_SQL,
        "refund_reason_matrix": plans.REFUND_REASON_MATRIX_SQL,
        "stream_daily_order_leakage": stream.DAILY_ORDER_LEAKAGE_SQL,
        "leakage_cube": plans.LEAKAGE_CUBE_SQL,
        "margin_bridge": plans.MARGIN_BRIDGE_SQL,
        "customer_profitability": plans.CUSTOMER_PROFITABILITY_SQL,
        "cohort_retention": plans.COHORT_RETENTION_SQL,
        "discount_lift": plans.DISCOUNT_LIFT_SQL,
        "refund_forecast": plans.REFUND_FORECAST_SQL,
        "refund_root_causes": plans.REFUND_ROOT_CAUSES_SQL,
        "leakage_total": plans.LEAKAGE_TOTAL_SQL,
        "leakage_by_type": plans.LEAKAGE_BY_TYPE_SQL,
        "leakage_by_quarter": plans.LEAKAGE_BY_QUARTER_SQL,
        "leakage_by_channel": plans.LEAKAGE_BY_CHANNEL_SQL,
        "leakage_by_year_quarter": plans.LEAKAGE_BY_YEAR_QUARTER_SQL,
        "subcategory_refund_share": plans.SUBCATEGORY_REFUND_SHARE_SQL,
        "profit_by_region": plans.PROFIT_BY_REGION_SQL,
        "leakage_by_segment": plans.LEAKAGE_BY_SEGMENT_SQL,
        "refunds_by_category": plans.REFUNDS_BY_CATEGORY_SQL,
        "campaign_margin": plans.CAMPAIGN_MARGIN_SQL,
        "discount_buckets": plans.DISCOUNT_BUCKETS_SQL,
        "segment_profitability": plans.SEGMENT_PROFITABILITY_SQL,
        "loss_making_products": plans.LOSS_MAKING_PRODUCTS_SQL,
        "leakage_by_tenure": plans.LEAKAGE_BY_TENURE_SQL,
        "leakage_pareto": plans.LEAKAGE_PARETO_SQL,
        "refunds_by_subcategory": plans.REFUNDS_BY_SUBCATEGORY_SQL,
        "refunds_by_product": plans.REFUNDS_BY_PRODUCT_SQL,
        "refunds_by_region_segment": plans.REFUNDS_BY_REGION_SEGMENT_SQL,
        "subcategory_refund_reasons": plans.SUBCATEGORY_REFUND_REASONS_SQL,
        "channel_leakage_by_type": plans.CHANNEL_LEAKAGE_BY_TYPE_SQL,
        "channel_segments": plans.CHANNEL_SEGMENTS_SQL,
        "channel_categories": plans.CHANNEL_CATEGORIES_SQL,
        "discounts_vs_refunds": plans.DISCOUNTS_VS_REFUNDS_SQL,
        "channel_refund_reasons": plans.CHANNEL_REFUND_REASONS_SQL,
        "revenue_waterfall": plans.REVENUE_WATERFALL_SQL,
        "profit_by_discount_bucket": plans.PROFIT_BY_DISCOUNT_BUCKET_SQL,
        "refund_value_share": plans.REFUND_VALUE_SHARE_SQL,
        "pareto_summary": plans.PARETO_SUMMARY_SQL,
        "recovery_estimates": plans.RECOVERY_ESTIMATES_SQL,
        "leakage_by_cohort": plans.LEAKAGE_BY_COHORT_SQL,
        "leakage_dense_rank": plans.LEAKAGE_DENSE_RANK_SQL,
        "leakage_rate_by_dimension": plans.LEAKAGE_RATE_BY_DIMENSION_SQL,
    }
