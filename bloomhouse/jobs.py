"""Ready-to-run jobs: each takes a SparkSession and the folder holding the input tables.

A folder holds Parquet tables named `<table>.parquet`: the raw feeds
raw_orders, raw_customers and raw_products, the landed CSV lines landing_lines,
the intake store intake_orders and the intake messages order_submissions.  Each
job reads only the tables and columns it needs.  Reports return a lazy DataFrame;
jobs whose purpose is to produce tables (loads, staging, the star, intake, streams,
the refresh) write them into a new run folder under the shared checkpoint folder
and return the written table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bloomhouse.operators import intake, quality, star as star_ops
from bloomhouse.operators.staging import kept_dates, stage_customers, stage_orders, stage_products
from bloomhouse.plans import approx, clusters, forecast, history, kpis
from bloomhouse.plans.warehouse import Star, build_star
from bloomhouse.plans.intake import OutcomeLog, run_batch
from bloomhouse.plans.pipeline import Warehouse, together, write_star
from bloomhouse.schemas import LANDING_LINES, RAW_CUSTOMER_COLUMNS, RAW_ORDER_COLUMNS, RAW_PRODUCT_COLUMNS, SUBMISSIONS
from bloomhouse.sources import landing, tables
from bloomhouse.sources.catalog import ALL_SALES_TABLE, WIDE_TABLE, publish
from bloomhouse.sources.intake_store import IntakeStore
from bloomhouse.streaming.intake import running_revenue, start_intake, start_running_revenue
from bloomhouse.streaming.landing import LandingLoader, start_landing_load
from bloomhouse.streaming.sources import PORTION, stream_table
from bloomhouse.streaming.staging import IncrementalStagedOrders, start_incremental_staging
from bloomhouse.streaming.wide import LiveWideTable, start_wide_upkeep
from bloomhouse.workspace import new_run_folder

RAW_ORDERS_TEXT = ", ".join(f"{c} string" for c in RAW_ORDER_COLUMNS)


def star_from(spark: SparkSession, folder: str) -> Star:
    """The star schema of the raw feeds in `folder`."""
    return build_star(
        tables.raw_orders(spark, folder),
        tables.raw_customers(spark, folder),
        tables.raw_products(spark, folder),
    )


def _written(spark: SparkSession, tables_to_write: dict[str, DataFrame], purpose: str) -> dict[str, DataFrame]:
    """Write each DataFrame as a table in a new run folder and return the tables read back."""
    run = new_run_folder(spark, purpose)

    def write(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{run}/{name}")
        return spark.read.parquet(f"{run}/{name}")

    written = together(*[(lambda n=n, d=d: write(n, d)) for n, d in tables_to_write.items()])
    return dict(zip(tables_to_write, written))


# Staging and the star schema.  These jobs write their tables (staged tables with their
# quarantine, dimensions, the fact) into a new run folder and return the written table.

def staged_orders(spark: SparkSession, folder: str) -> DataFrame:
    raw = tables.raw_orders(spark, folder)
    return _written(spark, {"quarantine_orders": quality.quarantined_orders(raw), "orders": stage_orders(raw)},
                    "staging")["orders"]


def staged_customers(spark: SparkSession, folder: str) -> DataFrame:
    raw = tables.raw_customers(spark, folder)
    return _written(spark, {"customers": stage_customers(raw),
                            "quarantine_customers": quality.quarantined_customers(raw)}, "staging")["customers"]


def staged_products(spark: SparkSession, folder: str) -> DataFrame:
    raw = tables.raw_products(spark, folder)
    return _written(spark, {"products": stage_products(raw),
                            "quarantine_products": quality.quarantined_products(raw)}, "staging")["products"]


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    staged = kept_dates(tables.raw_orders(spark, folder))
    return _written(spark, {"dim_date": star_ops.dim_date(staged)}, "star")["dim_date"]


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    staged = stage_customers(tables.raw_customers(spark, folder))
    return _written(spark, {"dim_customer": star_ops.dim_customer(staged)}, "star")["dim_customer"]


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    staged = stage_products(tables.raw_products(spark, folder))
    return _written(spark, {"dim_product": star_ops.dim_product(staged)}, "star")["dim_product"]


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table, written with its dimensions and checked against them."""
    s = star_from(spark, folder)
    return write_star(spark, s.orders, s.customers, s.products, new_run_folder(spark, "star"))


def fact_wide(spark: SparkSession, folder: str) -> DataFrame:
    """The wide table for BI tools, written and then published in the catalog under its stable name."""
    run = new_run_folder(spark, "wide")
    star_from(spark, folder).wide.write.parquet(run)
    publish(spark, WIDE_TABLE, run)
    return spark.read.parquet(run)


def all_sales_wide(spark: SparkSession, folder: str) -> DataFrame:
    """The wide table with the order app's orders added, written and published under a name of its own."""
    s, run = star_from(spark, folder), new_run_folder(spark, "all-sales")
    star_ops.all_sales_wide(s.wide, tables.intake_store(spark, folder), s.customers, s.products).write.parquet(run)
    publish(spark, ALL_SALES_TABLE, run)
    return spark.read.parquet(run)


def date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return star_ops.date_bounds(kept_dates(tables.raw_orders(spark, folder)))


def orphan_orders(spark: SparkSession, folder: str) -> DataFrame:
    return star_from(spark, folder).orphans


def recoverable_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders missing from the fact only because an id is padded or in the wrong case."""
    s = star_from(spark, folder)
    return star_ops.recoverable_orders(s.orders, s.customers, s.products)


# Landed CSV files.

def raw_order_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw orders from the landed files, written as the raw orders table."""
    rows = landing.load_order_files(tables.landing_lines(spark, folder))
    return _written(spark, {"raw_orders": rows}, "raw")["raw_orders"]


def raw_customer_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw customers from the landed files, written as the raw customers table."""
    rows = landing.load_customer_files(tables.landing_lines(spark, folder))
    return _written(spark, {"raw_customers": rows}, "raw")["raw_customers"]


# KPIs and reports.

def kpi_totals(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_totals(star_from(spark, folder).fact)


def sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.sales_by_month(star_from(spark, folder).fact)


def sales_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.sales_by_quarter(star_from(spark, folder).fact)


def sales_by_iso_week(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.sales_by_iso_week(star_from(spark, folder).fact)


def sales_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.sales_by_year(star_from(spark, folder).fact)


def sales_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.sales_by_weekday(star_from(spark, folder).fact)


def sales_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.sales_by_channel(star_from(spark, folder).fact)


def avg_ticket_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.avg_ticket_by_channel(star_from(spark, folder).fact)


def monthly_sales_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.monthly_sales_by_channel(star_from(spark, folder).fact)


def channel_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.channel_share_by_month(star_from(spark, folder).fact)


def margin_by_category(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from(spark, folder)
    return kpis.margin_by_category(s.sales, s.products)


def monthly_margin_by_category(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from(spark, folder)
    return kpis.monthly_margin_by_category(s.sales, s.products)


def sales_by_product(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from(spark, folder)
    return kpis.sales_by_product(s.sales, s.products)


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from(spark, folder)
    return kpis.top_products(s.sales, s.products)


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from(spark, folder)
    return kpis.top_products_per_category(s.sales, s.products)


def active_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from(spark, folder)
    return kpis.active_product_sales(s.sales, s.products)


def products_without_sales(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from(spark, folder)
    return kpis.products_without_sales(s.fact, s.products)


def negative_margin_orders(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from(spark, folder)
    return kpis.negative_margin_orders(s.fact, s.products)


def sales_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from(spark, folder)
    return kpis.sales_by_customer(s.fact, s.customers)


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from(spark, folder)
    return kpis.top_customers(s.fact, s.customers)


def top_customers_per_country(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from(spark, folder)
    return kpis.top_customers_per_country(s.fact, s.customers)


def sales_by_country(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from(spark, folder)
    return kpis.sales_by_country(s.fact, s.customers)


def sales_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from(spark, folder)
    return kpis.sales_by_segment(s.fact, s.customers)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from(spark, folder)
    places = _written(spark, {"sku_order": kpis.sku_order(s.products)}, "baskets")["sku_order"]
    return kpis.products_bought_together(s.sales, places)


def customers_without_orders(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from(spark, folder)
    return kpis.customers_without_orders(s.fact, s.customers)


def signup_cohort_revenue(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from(spark, folder)
    return kpis.signup_cohort_revenue(s.fact, s.customers)


def customer_order_span(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.customer_order_span(star_from(spark, folder).fact)


def repeat_customer_share(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.repeat_customer_share(star_from(spark, folder).fact)


def daily_sales_calendar(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from(spark, folder)
    return kpis.daily_sales_calendar(s.fact, s.calendar)


def revenue_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.revenue_year_over_year(star_from(spark, folder).fact)


def cumulative_revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.cumulative_revenue_by_month(star_from(spark, folder).fact)


# Data quality.

def cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.cleaning_report(tables.raw_orders(spark, folder), tables.raw_customers(spark, folder),
                                   tables.raw_products(spark, folder))


def quarantined_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined raw orders, written as the quarantine table next to staging."""
    rows = quality.quarantined_orders(tables.raw_orders(spark, folder))
    return _written(spark, {"quarantine_orders": rows}, "staging")["quarantine_orders"]


def filtered_orders(spark: SparkSession, folder: str) -> DataFrame:
    return quality.filtered_orders(tables.raw_orders(spark, folder))


def superseded_orders(spark: SparkSession, folder: str) -> DataFrame:
    return quality.superseded_orders(tables.raw_orders(spark, folder))


def repeated_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.repeated_dimension_keys(tables.raw_customers(spark, folder), tables.raw_products(spark, folder))


def not_null_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.not_null_violations(tables.raw_orders(spark, folder), tables.raw_customers(spark, folder),
                                       tables.raw_products(spark, folder))


def uncastable_values(spark: SparkSession, folder: str) -> DataFrame:
    return quality.uncastable_values(tables.raw_orders(spark, folder), tables.raw_customers(spark, folder),
                                     tables.raw_products(spark, folder))


def order_version_history(spark: SparkSession, folder: str) -> DataFrame:
    return quality.order_version_history(tables.raw_orders(spark, folder))


def channel_value_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.channel_value_audit(tables.raw_orders(spark, folder))


def order_flow_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from(spark, folder)
    return quality.order_flow(tables.raw_orders(spark, folder), s.customers, s.products)


# Order intake.

def intake_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Validate all submissions in `folder` as one batch against its intake store.

    The store's base is the stored table; accepted orders are appended under a new
    run folder in the shared checkpoint folder, and the outcomes are returned.
    """
    run = new_run_folder(spark, "intake-batch")
    store = IntakeStore(spark, f"{run}/store", base=tables.intake_store(spark, folder))
    log = OutcomeLog(spark, f"{run}/outcomes")
    return run_batch(tables.order_submissions(spark, folder), store, log, "batch-0")


def intake_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    evaluated = intake.evaluate(tables.order_submissions(spark, folder),
                                tables.intake_store(spark, folder).select("order_id"))
    return intake.intake_outcome_counts(evaluated)


def recent_orders(spark: SparkSession, folder: str) -> DataFrame:
    return intake.recent_orders(tables.intake_store(spark, folder))


def export_orders_json(spark: SparkSession, folder: str) -> DataFrame:
    """The intake store as JSON objects; also written as a JSON Lines folder under the shared folder."""
    rows = intake.order_json(tables.intake_store(spark, folder))
    out = new_run_folder(spark, "orders-json")
    rows.select("json").write.mode("overwrite").text(out)
    return rows


def intake_store_daily(spark: SparkSession, folder: str) -> DataFrame:
    return intake.store_daily(tables.intake_store(spark, folder))


def check_intake_store(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_intake_store(tables.intake_store(spark, folder))


def intake_unknown_keys(spark: SparkSession, folder: str) -> DataFrame:
    store = tables.intake_store(spark, folder).select("order_id", "customer_id", "sku")
    matches = star_ops.key_matches(store, stage_customers(tables.raw_customers(spark, folder)),
                                   stage_products(tables.raw_products(spark, folder)))
    return matches.where(~F.col("customer_known") | ~F.col("sku_known"))


# Warehouse refresh.

def refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full refresh into a new warehouse folder under the shared folder; returns the published fact."""
    warehouse = Warehouse(spark, new_run_folder(spark, "warehouse"))
    run_id = warehouse.refresh(tables.raw_orders(spark, folder), tables.raw_customers(spark, folder),
                               tables.raw_products(spark, folder))
    return warehouse.table("consumption", "fact_orders", run_id)


def warehouse_run_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.warehouse_run_history(tables.read_table(spark, folder, "refresh_log"))


# Streams.  Each job streams a table of `folder` to completion (available-now trigger)
# into a new run folder and returns the resulting table.

def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _intake_stream_run(spark: SparkSession, folder: str, run: str) -> tuple[IntakeStore, OutcomeLog]:
    store = IntakeStore(spark, f"{run}/store", base=tables.intake_store(spark, folder))
    log = OutcomeLog(spark, f"{run}/outcomes")
    subs = stream_table(spark, folder, "order_submissions", SUBMISSIONS, max_bytes_per_trigger=PORTION)
    _await(start_intake(subs, store, log, f"{run}/checkpoints/intake"))
    return store, log


def intake_stream(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_folder(spark, "intake-stream")
    _, log = _intake_stream_run(spark, folder, run)
    return intake.outcomes(log.read())


def _running_revenue(spark: SparkSession, folder: str, key: str) -> DataFrame:
    run = new_run_folder(spark, f"intake-revenue-{key}")
    store, _ = _intake_stream_run(spark, folder, run)
    _await(start_running_revenue(spark, store, key, f"{run}/totals", f"{run}/checkpoints/{key}"))
    return running_revenue(spark, key, f"{run}/totals")


def stream_channel_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return _running_revenue(spark, folder, "channel").select("channel", "orders", "revenue")


def stream_daily_intake_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return _running_revenue(spark, folder, "order_date").select("order_date", "orders", "revenue")


def stage_orders_incremental(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_folder(spark, "staging-stream")
    table = IncrementalStagedOrders(spark, f"{run}/staged")
    raw = stream_table(spark, folder, "raw_orders", RAW_ORDERS_TEXT, max_bytes_per_trigger=PORTION)
    _await(start_incremental_staging(raw, table, f"{run}/checkpoints/staging"))
    return table.read()


def stream_warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the three raw feeds into the live wide table; returns it by its published name."""
    table = LiveWideTable(spark, new_run_folder(spark, "live-wide"))
    feeds = [stream_table(spark, folder, name, ", ".join(f"{c} string" for c in columns), max_bytes_per_trigger=PORTION)
             for name, columns in (("raw_orders", RAW_ORDER_COLUMNS), ("raw_customers", RAW_CUSTOMER_COLUMNS),
                                   ("raw_products", RAW_PRODUCT_COLUMNS))]
    _await(start_wide_upkeep(*feeds, table))
    return spark.table(f"{table.database}.{table.name}")


def stream_landing_load(spark: SparkSession, folder: str) -> DataFrame:
    run = new_run_folder(spark, "landing-stream")
    loader = LandingLoader(spark, run)
    lines = stream_table(spark, folder, "landing_lines", LANDING_LINES, max_bytes_per_trigger=PORTION)
    _await(start_landing_load(lines, loader, f"{run}/checkpoints/landing"))
    return loader.read()


# Approximate reports, forecast and segments.

def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_customers_by_month(star_from(spark, folder).fact)


def approx_revenue_quantiles_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_revenue_quantiles_by_channel(star_from(spark, folder).fact)


def approx_top_skus_by_units(spark: SparkSession, folder: str) -> DataFrame:
    s = star_from(spark, folder)
    return approx.approx_top_skus_by_units(s.sales, s.products)


def monthly_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    sales = star_from(spark, folder).fact.select("channel", "date_id", "revenue")  # written once, as the model reads it several times
    return forecast.monthly_revenue_forecast(_written(spark, {"sales": sales}, "sales")["sales"])


def customer_value_clusters(spark: SparkSession, folder: str) -> DataFrame:
    totals = _written(spark, {"totals": clusters.customer_totals(star_from(spark, folder).fact)}, "sales")["totals"]
    return clusters.value_clusters(totals)


def quarantined_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Raw customer rows left out of staging, with the first failing check."""
    return quality.quarantined_customers(tables.raw_customers(spark, folder))


def quarantined_products(spark: SparkSession, folder: str) -> DataFrame:
    """Raw product rows left out of staging, with the first failing check."""
    return quality.quarantined_products(tables.raw_products(spark, folder))
