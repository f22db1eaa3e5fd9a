"""Laws that hold for any raw input: every raw row is accounted for, totals agree across
groupings, and results do not depend on how the input is partitioned."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bloomhouse.operators import quality
from bloomhouse.operators.staging import stage_orders
from bloomhouse.plans import kpis
from bloomhouse.plans.warehouse import build_star
from tests.fixtures import raw_feeds

ids = st.sampled_from(["R1", "R2", "R3", "R4", "", "r1"])
customers = st.sampled_from(["U1", "U2", "U3", "U9", " U1", None])
skus = st.sampled_from(["K1", "K2", "K3", "K4", "K9", None])
quantities = st.sampled_from(["1", "2", " 3 ", "+4", "0", "-1", "3.0", "abc", "", None, "99999999999"])
prices = st.sampled_from(["1.00", "2.5", "1.005", "-2.00", "0.00", "", " ", None, "10000000000", "$5"])
dates = st.sampled_from(["2025-01-01", "2025-01-02", "2024-12-31 10:00:00", "2025-01-03T08:00:00",
                         "2025-13-40", "2025-1-5", "2025-02-30", "2025-01-05 junk", "", None])
channels = st.sampled_from(["retail", " Retail ", "EXPORT", "\tecommerce", "phone", "", None])
rows = st.lists(st.tuples(ids, customers, skus, quantities, prices, dates, channels), min_size=0, max_size=40)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows)
def test_every_raw_row_is_accounted_for(spark, raw):
    raw_orders, raw_customers, raw_products = raw_feeds(spark, orders=raw)
    s = build_star(raw_orders, raw_customers, raw_products)
    flow = quality.order_flow(raw_orders, s.customers, s.products).first()
    assert flow["raw_rows"] == len(raw)
    assert flow["raw_rows"] == flow["filtered"] + flow["quarantined"] + flow["superseded"] + flow["staged"]
    assert flow["staged"] == flow["orphaned"] + flow["fact"]
    assert quality.filtered_orders(raw_orders).count() == flow["filtered"]
    assert quality.quarantined_orders(raw_orders).count() == flow["quarantined"]
    assert quality.superseded_orders(raw_orders).count() == flow["superseded"]
    assert s.fact.count() == flow["fact"] and s.orphans.count() == flow["orphaned"]


@SETTINGS
@given(rows)
def test_totals_agree_across_groupings(spark, raw):
    s = build_star(*raw_feeds(spark, orders=raw))
    total = kpis.kpi_totals(s.fact).first()["revenue"]
    by_month = kpis.sales_by_month(s.fact).agg(F.sum("revenue")).first()[0]
    by_channel = kpis.sales_by_channel(s.fact).agg(F.sum("revenue")).first()[0]
    by_category = kpis.margin_by_category(s.fact, s.products).agg(F.sum("revenue")).first()[0]
    assert total == by_month == by_channel == by_category


@SETTINGS
@given(rows, st.integers(min_value=1, max_value=7))
def test_staging_ignores_partitioning(spark, raw, parts):
    raw_orders, _, _ = raw_feeds(spark, orders=raw)
    one = sorted(map(tuple, stage_orders(raw_orders.coalesce(1)).collect()))
    many = sorted(map(tuple, stage_orders(raw_orders.repartition(parts)).collect()))
    assert one == many
