"""Approximate reports that stay cheap at any scale.

Distinct customers use HyperLogLog++ sketches (`approx_count_distinct`) and
revenue quantiles use Greenwald-Khanna summaries (`percentile_approx`); both
are merged map-side, so no task sees more than a sketch per group.  Best
sellers by units need no sketch: units per sku are summed with a combinable
aggregation (exact, so within any error bound) and the top rows are taken
with a bounded top-k.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bloomhouse.operators.star import with_calendar

# Relative standard deviation of the distinct-count sketch: 1%, so a 5% error is five deviations away.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summary: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_month(fact: DataFrame) -> DataFrame:
    return (
        with_calendar(fact, "year", "month").groupBy("year", "month")
        .agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("customers_estimate"),
             F.count(F.lit(1)).alias("order_count"))
        .orderBy("year", "month")
    )


def approx_revenue_quantiles_by_channel(fact: DataFrame) -> DataFrame:
    q = F.percentile_approx(F.col("revenue").cast("double"), [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        fact.groupBy("channel")
        .agg(F.count(F.lit(1)).alias("order_count"), q.alias("q"))
        .select("channel", "order_count", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
        .orderBy("channel")
    )


def approx_top_skus_by_units(sales: DataFrame, products: DataFrame, k: int = 20) -> DataFrame:
    """The `k` known products with the most units."""
    return (
        sales.groupBy("sku").agg(F.sum("quantity").cast("bigint").alias("units_estimate"))
        .join(products.select("sku"), "sku")
        .orderBy(F.desc("units_estimate"), "sku").limit(k)
    )
