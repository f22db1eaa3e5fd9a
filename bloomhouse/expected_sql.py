"""Expected-result SQL for the jobs whose result SQL can state, keyed by job name.

The statements are DuckDB SQL over the input tables registered as views under
their table names (raw_orders, raw_customers, raw_products, intake_orders,
order_submissions).  They are an independent statement of each job's result
and are used by the tests to check the Spark jobs.
"""

from bloomhouse.operators import intake_sql, quality_sql, staging_sql
from bloomhouse.plans import history_sql, kpis_sql


def expected_queries() -> dict[str, str]:
    return {
        "refresh_warehouse": staging_sql.FACT_ORDERS_SQL,
        "stage_orders": staging_sql.STAGE_ORDERS_SQL,
        "stage_customers": staging_sql.STAGE_CUSTOMERS_SQL,
        "stage_products": staging_sql.STAGE_PRODUCTS_SQL,
        "build_dim_date": staging_sql.DIM_DATE_SQL,
        "build_dim_customer": staging_sql.DIM_CUSTOMER_SQL,
        "build_dim_product": staging_sql.DIM_PRODUCT_SQL,
        "build_fact_orders": staging_sql.FACT_ORDERS_SQL,
        "date_bounds": staging_sql.DATE_BOUNDS_SQL,
        "orphan_orders": staging_sql.ORPHAN_ORDERS_SQL,
        "fact_wide": staging_sql.FACT_WIDE_SQL,
        "all_sales_wide": staging_sql.ALL_SALES_WIDE_SQL,
        "recoverable_orders": staging_sql.RECOVERABLE_ORDERS_SQL,
        "kpi_totals": kpis_sql.KPI_TOTALS_SQL,
        "sales_by_month": kpis_sql.SALES_BY_MONTH_SQL,
        "sales_by_quarter": kpis_sql.SALES_BY_QUARTER_SQL,
        "sales_by_iso_week": kpis_sql.SALES_BY_ISO_WEEK_SQL,
        "sales_by_year": kpis_sql.SALES_BY_YEAR_SQL,
        "sales_by_weekday": kpis_sql.SALES_BY_WEEKDAY_SQL,
        "sales_by_channel": kpis_sql.SALES_BY_CHANNEL_SQL,
        "avg_ticket_by_channel": kpis_sql.AVG_TICKET_BY_CHANNEL_SQL,
        "monthly_sales_by_channel": kpis_sql.MONTHLY_SALES_BY_CHANNEL_SQL,
        "channel_share_by_month": kpis_sql.CHANNEL_SHARE_BY_MONTH_SQL,
        "margin_by_category": kpis_sql.MARGIN_BY_CATEGORY_SQL,
        "monthly_margin_by_category": kpis_sql.MONTHLY_MARGIN_BY_CATEGORY_SQL,
        "sales_by_product": kpis_sql.SALES_BY_PRODUCT_SQL,
        "top_products": kpis_sql.TOP_PRODUCTS_SQL,
        "sales_by_customer": kpis_sql.SALES_BY_CUSTOMER_SQL,
        "top_customers": kpis_sql.TOP_CUSTOMERS_SQL,
        "sales_by_country": kpis_sql.SALES_BY_COUNTRY_SQL,
        "sales_by_segment": kpis_sql.SALES_BY_SEGMENT_SQL,
        "active_product_sales": kpis_sql.ACTIVE_PRODUCT_SALES_SQL,
        "daily_sales_calendar": kpis_sql.DAILY_SALES_CALENDAR_SQL,
        "top_products_per_category": kpis_sql.TOP_PRODUCTS_PER_CATEGORY_SQL,
        "top_customers_per_country": kpis_sql.TOP_CUSTOMERS_PER_COUNTRY_SQL,
        "customer_order_span": kpis_sql.CUSTOMER_ORDER_SPAN_SQL,
        "customers_without_orders": kpis_sql.CUSTOMERS_WITHOUT_ORDERS_SQL,
        "products_without_sales": kpis_sql.PRODUCTS_WITHOUT_SALES_SQL,
        "signup_cohort_revenue": kpis_sql.SIGNUP_COHORT_REVENUE_SQL,
        "repeat_customer_share": kpis_sql.REPEAT_CUSTOMER_SHARE_SQL,
        "negative_margin_orders": kpis_sql.NEGATIVE_MARGIN_ORDERS_SQL,
        "revenue_year_over_year": kpis_sql.REVENUE_YEAR_OVER_YEAR_SQL,
        "cumulative_revenue_by_month": kpis_sql.CUMULATIVE_REVENUE_BY_MONTH_SQL,
        "products_bought_together": kpis_sql.PRODUCTS_BOUGHT_TOGETHER_SQL,
        "warehouse_run_history": history_sql.WAREHOUSE_RUN_HISTORY_SQL,
        "cleaning_report": quality_sql.CLEANING_REPORT_SQL,
        "quarantined_orders": quality_sql.QUARANTINED_ORDERS_SQL,
        "quarantined_customers": quality_sql.QUARANTINED_CUSTOMERS_SQL,
        "quarantined_products": quality_sql.QUARANTINED_PRODUCTS_SQL,
        "filtered_orders": quality_sql.FILTERED_ORDERS_SQL,
        "superseded_orders": quality_sql.SUPERSEDED_ORDERS_SQL,
        "repeated_dimension_keys": quality_sql.REPEATED_DIMENSION_KEYS_SQL,
        "not_null_violations": quality_sql.NOT_NULL_VIOLATIONS_SQL,
        "uncastable_values": quality_sql.UNCASTABLE_VALUES_SQL,
        "order_version_history": quality_sql.ORDER_VERSION_HISTORY_SQL,
        "channel_value_audit": quality_sql.CHANNEL_VALUE_AUDIT_SQL,
        "order_flow_reconciliation": quality_sql.ORDER_FLOW_RECONCILIATION_SQL,
        "stream_warehouse_refresh": staging_sql.FACT_WIDE_SQL,
        "stage_orders_incremental": staging_sql.STAGE_ORDERS_SQL,
        "intake_batch": intake_sql.INTAKE_BATCH_SQL,
        "intake_stream": intake_sql.INTAKE_BATCH_SQL,
        "intake_outcome_counts": intake_sql.INTAKE_OUTCOME_COUNTS_SQL,
        "stream_channel_revenue": intake_sql.STREAM_CHANNEL_REVENUE_SQL,
        "stream_daily_intake_revenue": intake_sql.STREAM_DAILY_INTAKE_REVENUE_SQL,
        "recent_orders": intake_sql.RECENT_ORDERS_SQL,
        "intake_store_daily": intake_sql.INTAKE_STORE_DAILY_SQL,
        "check_intake_store": intake_sql.CHECK_INTAKE_STORE_SQL,
        "intake_unknown_keys": intake_sql.INTAKE_UNKNOWN_KEYS_SQL,
    }
