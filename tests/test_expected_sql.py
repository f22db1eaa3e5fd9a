"""Every job against its expected-result SQL on the sample tables."""

import pytest

from bloomhouse import jobs
from bloomhouse.expected_sql import expected_queries
from tests.duck import connect, normalized

JOB_FOR = {
    "refresh_warehouse": jobs.refresh_warehouse,
    "stage_orders": jobs.staged_orders,
    "stage_customers": jobs.staged_customers,
    "stage_products": jobs.staged_products,
    "build_dim_date": jobs.dim_date,
    "build_dim_customer": jobs.dim_customer,
    "build_dim_product": jobs.dim_product,
    "build_fact_orders": jobs.fact_orders,
}

NAMES = sorted(expected_queries())


def job(name):
    return JOB_FOR.get(name) or getattr(jobs, name)


@pytest.fixture(scope="module")
def duck(small_folder):
    return connect(small_folder)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_expected_sql(spark, small_folder, duck, name):
    got = normalized(job(name)(spark, small_folder).collect())
    want = normalized(duck.execute(expected_queries()[name]).fetchall())
    assert got == want


@pytest.mark.parametrize("name", ["sales_by_channel", "top_customers", "cleaning_report", "superseded_orders",
                                  "intake_batch", "order_flow_reconciliation"])
def test_job_matches_expected_sql_on_odd_rows(spark, data_root, name):
    folder = f"{data_root}/odd"
    got = normalized(job(name)(spark, folder).collect())
    want = normalized(connect(folder).execute(expected_queries()[name]).fetchall())
    assert got == want


def test_ordered_reports_come_sorted(spark, small_folder):
    months = [(r["year"], r["month"]) for r in jobs.sales_by_month(spark, small_folder).collect()]
    assert months == sorted(months)
    channels = [(-r["revenue"], r["channel"]) for r in jobs.sales_by_channel(spark, small_folder).collect()]
    assert channels == sorted(channels)
    recent = [r["created_at"] for r in jobs.recent_orders(spark, small_folder).collect()]
    assert recent == sorted(recent, reverse=True)
