"""Recoverable orders and the wide table of all sales, with values worked out by hand."""

import datetime as dt
from decimal import Decimal as D

from bloomhouse.operators import star
from bloomhouse.plans.warehouse import build_star
from bloomhouse.schemas import INTAKE_STORE
from tests.fixtures import raw_feeds

CUSTOMERS = [("U1", "Ana", "Peru", "Retail", "2023-01-10"), ("u2", "Bo", "Peru", "Retail", "2023-01-10"),
             ("U2 ", "Cy", "Peru", "Retail", "2023-01-10"), (" ", "Blank", "Peru", "Retail", "2023-01-10")]
PRODUCTS = [("K1", "Premium", "4.00", "True"), ("k9", "Luxury", "-1.50", "False")]


def order(order_id, customer_id, sku):
    return order_id, customer_id, sku, "2", "10.00", "2024-12-30", "retail"


def test_recoverable_orders(spark):
    orders = [
        order("known", "U1", "K1"), order("padded", " u1", "K1"), order("case", "U1", "K9 "), order("both", "u1 ", "k1"),
        order("two customers are like it", "U2", "K1"), order("unknown product", "u1", "K2"), order("blank", "", "K1")]
    s = build_star(*raw_feeds(spark, orders, CUSTOMERS, PRODUCTS))
    rows = {tuple(row) for row in star.recoverable_orders(s.orders, s.customers, s.products).collect()}
    assert rows == {("padded", " u1", "K1", "U1", "K1", D("20.00"), D("12.00")),
                    ("case", "U1", "K9 ", "U1", "k9", D("20.00"), D("23.00")),
                    ("both", "u1 ", "k1", "U1", "K1", D("20.00"), D("12.00"))}


def test_all_sales_keep_both_sources_apart(spark):
    s = build_star(*raw_feeds(spark, [order("R1", "U1", "K1")], CUSTOMERS, PRODUCTS))
    day, now = dt.date(2031, 5, 9), dt.datetime(2025, 1, 1)
    store = spark.createDataFrame([
        ("R1", "U1", "k9", 2_000_000_000, D("9999999999.99"), day, "export", now),
        ("W2", "u1", "K1", 1, D("1.00"), day, "export", now)], INTAKE_STORE)
    rows = {row.source: row for row in star.all_sales_wide(s.wide, store, s.customers, s.products).collect()}
    assert len(rows) == 2 and {row.order_id for row in rows.values()} == {"R1"}
    assert (rows["warehouse"].revenue, rows["warehouse"].margin) == (D("20.00"), D("12.00"))
    app = rows["intake"]
    assert (app.year, app.quarter, app.month_name, app.customer_name, app.product_active) == (2031, 2, "May", "Ana", False)
    assert (app.revenue, app.cost) == (D("19999999999980000000.00"), D("-3000000000.00"))
    assert app.margin == app.revenue - app.cost
