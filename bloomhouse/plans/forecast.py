"""Monthly revenue forecast per channel.

A seasonal trend model fitted with aggregate functions only: per channel, a
least-squares line through monthly revenue (`regr_slope`, `regr_intercept`)
times a month-of-year factor (the average ratio of actual to fitted revenue in
that calendar month).  The history is one row per channel and month, so every
step works on small aggregated data; the fit is distributed by channel.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bloomhouse.operators.star import with_calendar


def _month_index(year, month):
    return year.cast("int") * 12 + month.cast("int") - 1


def monthly_revenue_forecast(fact: DataFrame, horizon: int = 6, trend_months: int = 3) -> DataFrame:
    """Forecast revenue per channel for the `horizon` months after the last month with sales.

    Forecasts are not negative: a falling trend bottoms out at zero.
    Channels with fewer than `trend_months` months of history are forecast from their mean.
    Columns: channel, year, month, forecast_revenue decimal(38,2), history_months.
    """
    monthly = (
        with_calendar(fact, "year", "month").groupBy("channel", "year", "month")
        .agg(F.sum("revenue").cast("double").alias("revenue"))
        .withColumn("t", _month_index(F.col("year"), F.col("month")))
    )
    fit = monthly.groupBy("channel").agg(
        F.when(F.count(F.lit(1)) >= trend_months, F.regr_slope("revenue", "t")).alias("slope"),
        F.when(F.count(F.lit(1)) >= trend_months, F.regr_intercept("revenue", "t")).alias("intercept"),
        F.count(F.lit(1)).alias("history_months"),
        F.avg("revenue").alias("mean_revenue"),
    )
    last_t = monthly.agg(F.max("t").alias("last_t")).first()["last_t"]
    fitted = monthly.join(fit, "channel").withColumn(
        "fitted", F.coalesce(F.col("intercept") + F.col("slope") * F.col("t"), F.col("mean_revenue")))
    seasonal = (
        fitted.where(F.col("fitted") > 0)
        .groupBy("channel", "month").agg(F.avg(F.col("revenue") / F.col("fitted")).alias("factor"))
    )
    if last_t is None:
        last_t = 0
    future = (
        fit.select("*", F.explode(F.sequence(F.lit(last_t + 1), F.lit(last_t + horizon))).alias("t"))
        .withColumn("year", (F.floor(F.col("t") / 12)).cast("smallint"))
        .withColumn("month", (F.col("t") % 12 + 1).cast("smallint"))
    )
    trend = F.greatest(F.coalesce(F.col("intercept") + F.col("slope") * F.col("t"), F.col("mean_revenue")),
                       F.lit(0.0))
    return (
        future.join(seasonal, ["channel", "month"], "left")
        .select(
            "channel", "year", "month",
            (trend * F.coalesce(F.col("factor"), F.lit(1.0))).cast("decimal(38,2)").alias("forecast_revenue"),
            "history_months",
        )
        .orderBy("channel", "year", "month")
    )
