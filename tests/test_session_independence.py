"""Results do not depend on ANSI mode or the session time zone."""

import pytest

from bloomhouse import jobs
from bloomhouse.expected_sql import expected_queries
from tests.duck import connect, normalized

NAMES = ["stage_orders", "kpi_totals", "intake_batch", "intake_store_daily", "recent_orders", "uncastable_values",
         "intake_outcome_counts"]
JOB_FOR = {"stage_orders": jobs.staged_orders}


@pytest.fixture
def lax_session(spark):
    saved = {k: spark.conf.get(k) for k in ["spark.sql.ansi.enabled", "spark.sql.session.timeZone"]}
    spark.conf.set("spark.sql.ansi.enabled", "false")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark
    for k, v in saved.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("name", NAMES)
def test_same_result_without_ansi_and_in_another_zone(lax_session, small_folder, name):
    job = JOB_FOR.get(name) or getattr(jobs, name)
    got = normalized(job(lax_session, small_folder).collect())
    want = normalized(connect(small_folder).execute(expected_queries()[name]).fetchall())
    assert got == want
