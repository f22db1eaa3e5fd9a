"""Jobs whose result SQL cannot state: checked against brute force, round trips or constructed data."""

import datetime as dt
from decimal import Decimal as D

import pyspark.sql.functions as F

from bloomhouse import jobs
from bloomhouse.operators import intake
from bloomhouse.plans import approx, forecast
from bloomhouse.sources import tables


def test_distinct_customer_estimates_within_five_percent(spark, small_folder):
    fact = jobs.star_from(spark, small_folder).fact
    est = {(r["year"], r["month"]): (r["customers_estimate"], r["order_count"])
           for r in approx.approx_distinct_customers_by_month(fact).collect()}
    exact = {(r["year"], r["month"]): (r["n"], r["c"]) for r in
             fact.groupBy(F.year("date_id").alias("year"), F.month("date_id").alias("month"))
             .agg(F.countDistinct("customer_id").alias("n"), F.count("*").alias("c")).collect()}
    assert set(est) == set(exact)
    for key, (n, c) in exact.items():
        assert abs(est[key][0] - n) <= 0.05 * n and est[key][1] == c


def test_revenue_quantiles_within_rank_bound(spark, small_folder):
    fact = jobs.star_from(spark, small_folder).fact
    values = {}
    for r in fact.select("channel", F.col("revenue").cast("double").alias("v")).collect():
        values.setdefault(r["channel"], []).append(r["v"])
    for r in approx.approx_revenue_quantiles_by_channel(fact).collect():
        vs = sorted(values[r["channel"]])
        n = len(vs)
        assert r["order_count"] == n
        for q, value in [(0.5, r["p50"]), (0.9, r["p90"])]:
            lo = sum(1 for v in vs if v < value)
            hi = sum(1 for v in vs if v <= value)
            assert value in vs
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_top_skus_by_units_bounds(spark, small_folder):
    star = jobs.star_from(spark, small_folder)
    fact, products = star.fact, star.products
    units = {r["sku"]: r["u"] for r in fact.groupBy("sku").agg(F.sum("quantity").alias("u")).collect()}
    total = sum(units.values())
    got = [(r["sku"], r["units_estimate"]) for r in approx.approx_top_skus_by_units(fact, products).collect()]
    assert len(got) <= 20
    assert [e for _, e in got] == sorted((e for _, e in got), reverse=True)
    for sku, estimate in got:
        assert abs(estimate - units[sku]) <= 0.001 * total
    twentieth = sorted(units.values(), reverse=True)[min(19, len(units) - 1)]
    must = {s for s, u in units.items() if u > twentieth + 0.002 * total}
    assert must <= {s for s, _ in got}


def test_json_export_round_trips(spark, small_folder):
    store = tables.intake_store(spark, small_folder)
    exported = intake.order_json(store)
    schema = ("order_id string, customer_id string, sku string, quantity int, unit_price decimal(12,2), "
              "order_date string, channel string, created_at string")
    back = exported.select(F.from_json("json", schema).alias("j")).select(
        "j.order_id", "j.customer_id", "j.sku", "j.quantity", "j.unit_price",
        F.to_date("j.order_date").alias("order_date"), "j.channel",
        F.to_timestamp("j.created_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX").alias("created_at"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, store.collect()))
    assert exported.where(~F.col("json").rlike('^[{]"order_id":')).count() == 0


def _fact(spark, rows):
    return spark.createDataFrame(rows, "customer_id string, date_id date, revenue decimal(14,2), channel string")


def test_forecast_recovers_trend_and_season(spark):
    rows = []
    for i in range(36):
        year, month = 2022 + i // 12, i % 12 + 1
        season = 1.5 if month == 12 else 1.0
        amount = D(str(round((1000 + 10 * i) * season, 2)))
        rows.append(("C1", dt.date(year, month, 15), amount, "retail"))
    out = forecast.monthly_revenue_forecast(_fact(spark, rows), horizon=12).collect()
    assert len(out) == 12 and out[0]["year"] == 2025 and out[0]["month"] == 1
    by_month = {r["month"]: float(r["forecast_revenue"]) for r in out}
    for month, value in by_month.items():
        i = 36 + month - 1
        truth = (1000 + 10 * i) * (1.5 if month == 12 else 1.0)
        assert abs(value - truth) / truth < 0.08


def test_forecast_held_out_half_year(spark, data_root):
    fact = jobs.star_from(spark, f"{data_root}/sf0.01").fact
    train = fact.where(F.col("date_id") < "2025-01-01")
    held_out = fact.where(F.col("date_id") >= "2025-01-01")
    last_year = fact.where((F.col("date_id") >= "2024-01-01") & (F.col("date_id") < "2025-01-01"))
    predicted = {r["channel"]: float(r["s"]) for r in forecast.monthly_revenue_forecast(train, horizon=6)
                 .groupBy("channel").agg(F.sum("forecast_revenue").alias("s")).collect()}
    actual = {r["channel"]: float(r["s"]) for r in held_out.groupBy("channel").agg(F.sum("revenue").alias("s")).collect()}
    naive = {r["channel"]: float(r["s"]) / 2 for r in last_year.groupBy("channel").agg(F.sum("revenue").alias("s")).collect()}
    for channel in ["retail", "wholesale", "ecommerce", "export"]:
        error = abs(predicted[channel] - actual[channel]) / actual[channel]
        assert error < 0.15
        assert error < abs(naive[channel] - actual[channel]) / actual[channel]
