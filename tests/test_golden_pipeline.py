import datetime as dt
from decimal import Decimal as D

import pytest

from bloomhouse.operators import quality, star
from bloomhouse.plans import kpis
from bloomhouse.plans.warehouse import build_star
from tests.fixtures import ORDERS, raw_feeds


@pytest.fixture(scope="module")
def golden(spark):
    return build_star(*raw_feeds(spark))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_staged_and_fact_counts(golden):
    assert golden.orders.count() == 7
    fact = {r["order_id"]: r for r in golden.fact.collect()}
    assert sorted(fact) == ["R1", "R10", "R2", "R3", "R9"]
    assert (fact["R1"]["revenue"], fact["R1"]["cost"], fact["R1"]["margin"]) == (D("30.00"), D("12.00"), D("18.00"))
    assert (fact["R2"]["revenue"], fact["R2"]["cost"], fact["R2"]["margin"]) == (D("4.04"), D("-6.00"), D("10.04"))
    assert (fact["R3"]["revenue"], fact["R3"]["cost"], fact["R3"]["margin"]) == (D("8.00"), D("10.50"), D("-2.50"))
    assert (fact["R9"]["revenue"], fact["R9"]["cost"], fact["R9"]["margin"]) == (D("0.00"), D("10.00"), D("-10.00"))
    assert (fact["R10"]["revenue"], fact["R10"]["cost"], fact["R10"]["margin"]) == (D("-2.00"), D("4.00"), D("-6.00"))
    assert fact["R1"]["channel"] == "retail" and fact["R2"]["channel"] == "ecommerce"
    assert fact["R2"]["date_id"] == dt.date(2025, 1, 1)


def test_dimension_imputation(golden):
    customers = {r["customer_id"]: r for r in golden.customers.collect()}
    assert customers["U2"]["country"] == "Unknown"
    assert customers["U3"]["segment"] == "Unknown"
    assert customers["U3"]["country"] == "Chile"
    assert customers["U4"]["country"] == "NA"
    products = {r["sku"]: r for r in golden.products.collect()}
    assert [products[k]["active"] for k in ["K1", "K2", "K3", "K4"]] == [True, True, False, False]
    assert products["K2"]["category"] == "Uncategorized"


def test_calendar(golden):
    days = golden.calendar.orderBy("date_id").collect()
    assert len(days) == 8
    assert days[0]["date_id"] == dt.date(2024, 12, 30) and days[-1]["date_id"] == dt.date(2025, 1, 6)
    first = days[0]
    assert (first["year"], first["quarter"], first["month"], first["month_name"], first["week"], first["day"],
            first["weekday"]) == (2024, 4, 12, "December", 1, 30, "Monday")


def test_kpis(golden):
    fact = golden.fact
    assert rows(kpis.kpi_totals(fact)) == [(D("40.04"), D("9.54"), 5, D("8.01"))]
    assert rows(kpis.sales_by_month(fact)) == [
        (2024, 12, "December", D("30.00"), D("18.00"), 1),
        (2025, 1, "January", D("10.04"), D("-8.46"), 4),
    ]
    assert rows(kpis.sales_by_channel(fact)) == [
        ("retail", D("28.00"), 2, D("69.93")),
        ("export", D("8.00"), 1, D("19.98")),
        ("ecommerce", D("4.04"), 1, D("10.09")),
        ("phone", D("0.00"), 1, D("0.00")),
    ]
    assert rows(kpis.margin_by_category(fact, golden.products)) == [
        ("Premium", D("28.00"), D("12.00"), D("42.86")),
        ("Uncategorized", D("4.04"), D("10.04"), D("248.51")),
        ("Standard", D("8.00"), D("-2.50"), D("-31.25")),
        ("Sample", D("0.00"), D("-10.00"), None),
    ]
    assert rows(kpis.top_customers(fact, golden.customers)) == [
        ("U1", "Inés Peña", "Peru", "Retail", D("30.00"), 1),
        ("U3", "Omar Díaz", "Chile", "Unknown", D("6.00"), 2),
        ("U2", "Inés Peña", "Unknown", "Wholesale", D("4.04"), 2),
    ]
    assert rows(kpis.top_products(fact, golden.products)) == [
        ("K1", "Premium", 4, D("28.00"), D("12.00")),
        ("K3", "Standard", 1, D("8.00"), D("-2.50")),
        ("K2", "Uncategorized", 4, D("4.04"), D("10.04")),
        ("K4", "Sample", 5, D("0.00"), D("-10.00")),
    ]


def test_orphans_and_reconciliation(spark, golden):
    orphans = {r["order_id"]: (r["customer_known"], r["sku_known"]) for r in golden.orphans.collect()}
    assert orphans == {"R7": (False, True), "R8": (True, False)}
    raw_orders, _, _ = raw_feeds(spark)
    flow = quality.order_flow(raw_orders, golden.customers, golden.products).first().asDict()
    assert flow == {"raw_rows": 12, "filtered": 4, "quarantined": 0, "superseded": 1, "staged": 7,
                    "orphaned": 2, "fact": 5}


def test_filtered_rules_in_order(spark):
    raw_orders, _, _ = raw_feeds(spark)
    rules = sorted((r["order_id"], r["rule"]) for r in quality.filtered_orders(raw_orders).collect())
    assert rules == [("R3", "blank_price"), ("R4", "quantity_not_positive"), ("R5", "quantity_not_positive"),
                     ("R6", "bad_date_shape")]


def test_superseded_keeps_latest(spark):
    raw_orders, _, _ = raw_feeds(spark)
    out = rows(quality.superseded_orders(raw_orders))
    assert out == [("R1", "U1", "K1", "2", "10.00", "2024-12-29", "retail", dt.date(2024, 12, 30))]


def test_exact_repeats_count_as_superseded_except_one(spark):
    repeated = ORDERS + [ORDERS[1], ORDERS[1]]
    raw_orders, _, _ = raw_feeds(spark, orders=repeated)
    out = rows(quality.superseded_orders(raw_orders))
    assert len(out) == 3
    assert sum(1 for r in out if r[5] == "2024-12-30") == 2


def test_tie_on_date_breaks_by_customer_then_sku(spark):
    tied = [
        ("T1", "U3", "K1", "1", "1.00", "2025-01-05", "retail"),
        ("T1", "U1", "K3", "1", "1.00", "2025-01-05 10:00:00", "retail"),
        ("T1", "U1", "K1", "9", "1.00", "2025-01-05", "retail"),
        ("T1", "U1", "K1", "2", "1.00", "2025-01-05", "retail"),
    ]
    raw_orders, customers, products = raw_feeds(spark, orders=tied)
    s = build_star(raw_orders, customers, products)
    kept = s.orders.first()
    assert (kept["customer_id"], kept["sku"], kept["quantity"]) == ("U1", "K1", 2)


def test_quarantine_reasons(spark):
    odd = [
        ("Q1", "U1", "K1", "3.0", "1.00", "2025-01-05", "retail"),
        ("Q2", "U1", "K1", "1", " ", "2025-01-05", "retail"),
        ("Q3", "U1", "K1", "1", "10000000000", "2025-01-05", "retail"),
        ("Q4", "U1", "K1", "1", "1.00", "2025-02-30", "retail"),
        ("Q5", "U1", "K1", "1", "1.00", "2025-01-05 junk", "retail"),
        ("Q6", "U1", "K1", "1", "1.00", "2025-01-05", None),
        ("Q7", "U1", "K1", " +3 ", "9999999999.994", "2025-01-05T10:00:00", "retail"),
    ]
    raw_orders, _, _ = raw_feeds(spark, orders=odd)
    reasons = dict((r["order_id"], r["reason"]) for r in quality.quarantined_orders(raw_orders).collect())
    assert reasons == {"Q1": "quantity", "Q2": "unit_price", "Q3": "unit_price", "Q4": "order_date",
                       "Q5": "order_date", "Q6": "missing_value"}


def test_repeated_dimension_key_fails(spark):
    raw_orders, customers, products = raw_feeds(
        spark, customers=[("U1", "A", "Peru", "Retail", "2023-01-01"), ("U1", "B", "Peru", "Retail", "2023-01-02")])
    s = build_star(raw_orders, customers, products)
    with pytest.raises(Exception, match="occurs 2 times"):
        s.fact.collect()
    found = rows(quality.repeated_dimension_keys(customers, products))
    assert found == [("raw_customers", "U1", 2)]


def test_empty_fact_gives_one_kpi_row(spark):
    raw_orders, customers, products = raw_feeds(spark, orders=[])
    s = build_star(raw_orders, customers, products)
    assert rows(kpis.kpi_totals(s.fact)) == [(None, None, 0, None)]
    assert s.calendar.count() == 0
    assert rows(star.date_bounds(s.orders)) == [(None, None)]


def test_missing_foreign_keys_come_once(golden):
    known = golden.customers.where("customer_id <> 'U1'")
    assert rows(star.missing_foreign_keys(golden.fact.unionByName(golden.fact), known, "customer_id")) == [("U1",)]
