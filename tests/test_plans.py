"""Plan shape: no Python evaluation, no Cartesian products, pruned scans, bounded top-k."""

import datetime as dt

import pytest

from bloomhouse import jobs
from bloomhouse.operators import intake
from bloomhouse.operators.staging import stage_orders
from bloomhouse.plans import kpis
from bloomhouse.sources import tables

NAMES = ["kpi_totals", "sales_by_month", "sales_by_channel", "margin_by_category", "top_customers",
         "top_products_per_category", "fact_wide", "superseded_orders", "cleaning_report", "intake_outcome_counts",
         "order_flow_reconciliation", "raw_order_files", "sales_by_country", "daily_sales_calendar"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_no_python_or_cartesian_nodes(spark, small_folder, name):
    text = plan(getattr(jobs, name)(spark, small_folder))
    for node in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert node not in text


def test_scan_reads_only_needed_columns(spark, small_folder):
    text = plan(jobs.recent_orders(spark, small_folder))
    assert "TakeOrderedAndProject" in text
    prune = plan(jobs.channel_value_audit(spark, small_folder))
    read = prune[prune.index("ReadSchema"):].split("\n")[0]
    assert "channel" in read
    for unused in ["quantity", "unit_price", "order_date", "customer_id", "sku"]:
        assert unused not in read


def test_top_k_per_group_limits_before_shuffle(spark, small_folder):
    df = jobs.top_products_per_category(spark, small_folder)
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text


@pytest.mark.parametrize("name", ["sales_by_product", "top_products", "margin_by_category", "monthly_margin_by_category",
                                  "active_product_sales", "top_products_per_category", "approx_top_skus_by_units"])
def test_orders_are_added_up_by_sku_before_they_meet_the_products(spark, small_folder, name):
    """Below the join with the products: a partial sum in every task, an exchange by sku, then the final sum."""
    lines = plan(getattr(jobs, name)(spark, small_folder)).splitlines()
    depth = {i: len(line) - len(line.lstrip(" :+-*()0123456789")) for i, line in enumerate(lines)}
    sums = [i for i, line in enumerate(lines) if "HashAggregate" in line and "partial_sum(quantity" in line]
    assert len(sums) == 1
    above = [lines[i] for i in range(sums[0]) if depth[i] < depth[sums[0]] and all(depth[i] < depth[j] for j in range(i + 1, sums[0]))]
    joins = [i for i, line in enumerate(above) if "Join" in line]
    exchanges = [i for i, line in enumerate(above) if "Exchange hashpartitioning(sku" in line]
    assert joins and exchanges and joins[-1] < exchanges[-1]


def test_choosing_valid_submissions_does_not_parse_their_payloads_again(spark, small_folder):
    checked = intake.validate(intake.parse_submissions(tables.order_submissions(spark, small_folder)))
    valid = checked.where("reason is null and order_id is not null")
    assert valid._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1


def test_staging_moves_no_raw_text_of_typed_values(spark, small_folder):
    text = stage_orders(tables.raw_orders(spark, small_folder))._jdf.queryExecution().optimizedPlan().toString()
    assert "min(" in text
    assert "raw_unit_price" not in text


def test_dates_are_kept_without_sorting_the_orders(spark, small_folder):
    assert "SortAggregate" not in plan(jobs.date_bounds(spark, small_folder))


def test_version_history_reads_the_orders_once(spark, small_folder):
    assert plan(jobs.order_version_history(spark, small_folder)).count("FileScan") == 1


def test_order_versions_are_dealt_by_order_id_alone(spark, small_folder):
    """One exchange by order id then serves counting, choosing and joining the versions of large feeds."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(jobs.superseded_orders(spark, small_folder))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchanges = [line.split("hashpartitioning(")[1] for line in text.splitlines() if "Exchange hashpartitioning(" in line]
    assert exchanges and not [line for line in exchanges if "customer_id" in line]


def test_wide_orders_meet_their_customers_last(spark, small_folder):
    lines = jobs.star_from(spark, small_folder).wide._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert "customer_id" in next(line for line in lines if "Join Inner" in line)


def test_large_baskets_are_counted_without_a_row_for_each_pair(spark):
    """A reseller's basket of 400 skus: 79,800 pairs, of which no operator makes rows."""
    day = dt.date(2025, 3, 1)
    skus = [f"K{i:03d}" for i in range(400)]
    sales = spark.createDataFrame([("U1", day, sku) for sku in skus] + [("U2", day, sku) for sku in ("K007", "K399", "K399")],
                                  "customer_id string, date_id date, sku string")
    places = spark.createDataFrame([(sku, i // 200 << 33 | i % 200) for i, sku in enumerate(skus)], "sku string, place long")
    out = kpis.products_bought_together(sales, places)
    found = {(r["sku"], r["rank"]): (r["other_sku"], r["baskets"]) for r in out.collect()}
    assert len(found) == 4000
    assert [found["K399", i] for i in (1, 2, 3)] == [("K007", 2), ("K000", 1), ("K001", 1)]
    assert [found["K000", i] for i in (1, 10)] == [("K001", 1), ("K010", 1)]
    assert not [line for line in plan(out).splitlines() if "Join [customer_id" in line]
