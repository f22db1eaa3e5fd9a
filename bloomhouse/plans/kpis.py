"""Sales reports over the order fact.

Every report aggregates the fact first and joins dimension attributes to the
aggregated rows afterwards (valid because dimension keys are unique), so the
fact is shuffled once, already combined map-side, and the join sees one row per
customer or product instead of one per order.  Sums are exact decimal(38,2);
ratios round half away from zero on integer cents.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bloomhouse.functions.calendar import calendar_columns
from bloomhouse.functions.numeric import exact_sum, half_up_ratio
from bloomhouse.operators.star import with_calendar


def _measures(units: bool = False, margin: bool = True) -> list:
    cols = []
    if units:
        cols.append(F.sum("quantity").cast("bigint").alias("units"))
    cols.append(exact_sum("revenue").alias("revenue"))
    if margin:
        cols.append(exact_sum("margin").alias("margin"))
    cols.append(F.count(F.lit(1)).alias("order_count"))
    return cols


def _pct(num: str, den: str, result_type: str = "decimal(38,2)"):
    return half_up_ratio(F.col(num), F.col(den), factor=100, result_type=result_type)


def kpi_totals(fact: DataFrame) -> DataFrame:
    """Total revenue and margin, order count and average ticket; always exactly one row."""
    return fact.agg(*_measures()).select(
        "revenue", "margin", "order_count",
        half_up_ratio(F.col("revenue"), F.col("order_count")).alias("avg_ticket"),
    )


def sales_by_period(fact: DataFrame, parts: list[str], units: bool = False) -> DataFrame:
    """Revenue, margin and order count per combination of calendar `parts` of the order date."""
    return with_calendar(fact, *parts).groupBy(*parts).agg(*_measures(units=units))


def sales_by_month(fact: DataFrame) -> DataFrame:
    """Revenue, margin and orders per year and month, chronologically."""
    cal = calendar_columns(F.col("date_id"))
    return (
        fact.groupBy(cal["year"].alias("year"), cal["month"].alias("month"))
        .agg(F.first(cal["month_name"]).alias("month_name"), *_measures())
        .select("year", "month", "month_name", "revenue", "margin", "order_count")
        .orderBy("year", "month")
    )


def sales_by_quarter(fact: DataFrame) -> DataFrame:
    return sales_by_period(fact, ["year", "quarter"]).orderBy("year", "quarter")


def sales_by_iso_week(fact: DataFrame) -> DataFrame:
    """Per calendar year and ISO week, paired as the calendar pairs them."""
    return sales_by_period(fact, ["year", "week"]).orderBy("year", "week")


def sales_by_year(fact: DataFrame) -> DataFrame:
    return (
        sales_by_period(fact, ["year"])
        .select("year", "revenue", "margin", "order_count", _pct("margin", "revenue").alias("margin_pct"))
        .orderBy("year")
    )


def sales_by_weekday(fact: DataFrame) -> DataFrame:
    return (
        sales_by_period(fact, ["weekday"])
        .select("weekday", "revenue", "margin", "order_count",
                half_up_ratio(F.col("revenue"), F.col("order_count")).alias("avg_ticket"))
        .orderBy("weekday")
    )


def sales_by_channel(fact: DataFrame) -> DataFrame:
    """Revenue, orders and percent of all revenue per channel, largest first.

    The grand total is a window over the aggregated rows (one per channel).
    """
    per = fact.groupBy("channel").agg(*_measures(margin=False))
    total = F.sum("revenue").over(Window.partitionBy())
    return (
        per.select("channel", "revenue", "order_count",
                   half_up_ratio(F.col("revenue"), total, factor=100).alias("revenue_pct"))
        .orderBy(F.desc("revenue"), "channel")
    )


def avg_ticket_by_channel(fact: DataFrame) -> DataFrame:
    per = fact.groupBy("channel").agg(*_measures(units=True, margin=False))
    return per.select(
        "channel", "order_count",
        half_up_ratio(F.col("revenue"), F.col("order_count")).alias("avg_ticket"),
        half_up_ratio(F.col("units"), F.col("order_count"), result_type="decimal(18,2)").alias("avg_units"),
    ).orderBy("channel")


def monthly_sales_by_channel(fact: DataFrame) -> DataFrame:
    return (
        with_calendar(fact, "year", "month").groupBy("year", "month", "channel").agg(*_measures())
        .orderBy("year", "month", "channel")
    )


def channel_share_by_month(fact: DataFrame) -> DataFrame:
    """Each channel's percent of its month's revenue; the month total is a window over aggregated rows."""
    per = with_calendar(fact, "year", "month").groupBy("year", "month", "channel").agg(
        exact_sum("revenue").alias("revenue"))
    month_total = F.sum("revenue").over(Window.partitionBy("year", "month"))
    return per.select(
        "year", "month", "channel", "revenue",
        half_up_ratio(F.col("revenue"), month_total, factor=100).alias("revenue_pct"),
    ).orderBy("year", "month", "channel")


def _by_product(sales: DataFrame, products: DataFrame, attribute: str, *extra: str) -> DataFrame:
    """Units, revenue, margin and orders of each sold sku, with an `attribute` of the product.

    `sales` is the fact, or orders that don't carry their costs yet (`Star.sales`).  Those are added up first and
    get their cost afterwards, as unit cost x units: the join meets one row for each sku, and a sku with a large
    part of all orders is added up by many tasks.  Such a report fails if the largest revenue and the largest cost
    of a sku together don't fit an order's amounts.
    """
    if "margin" in sales.columns:
        return sales.groupBy("sku", *extra).agg(*_measures(units=True)).join(products.select("sku", attribute), "sku")
    totals = sales.groupBy("sku", *extra).agg(
        *_measures(units=True, margin=False), F.max("quantity").alias("most"), F.max(F.abs("revenue")).alias("dearest"))
    rows = totals.join(products.select("sku", attribute, "cost"), "sku")
    largest = F.col("dearest") + F.abs("cost") * F.col("most")
    error = F.raise_error(F.concat(F.lit("an order of "), F.col("sku"), F.lit(" may be too large")))
    margin = (F.col("revenue") - (F.col("cost") * F.col("units"))).cast("decimal(38,2)")
    fits = largest < F.lit(10 ** 12)
    return rows.withColumn("margin", F.when(fits, margin).otherwise(error.cast("decimal(38,2)"))).drop("most", "dearest", "cost")


def _by_customer(fact: DataFrame, *extra: str) -> DataFrame:
    return fact.groupBy("customer_id", *extra).agg(*_measures(margin=True))


def sales_by_product(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Units, revenue and margin for every sold sku, with its category."""
    return _by_product(fact, products, "category").select("sku", "category", "units", "revenue", "margin")


def top_products(fact: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The `k` skus with the highest revenue (ties to the smaller sku)."""
    return sales_by_product(fact, products).orderBy(F.desc("revenue"), "sku").limit(k)


def sales_by_customer(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue and orders for every buying customer, grouped by id, with its attributes."""
    attrs = customers.select("customer_id", "name", "country", "segment")
    return _by_customer(fact).join(attrs, "customer_id", "inner").select(
        "customer_id", "name", "country", "segment", "revenue", "order_count")


def top_customers(fact: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The `k` customers with the highest revenue (ties to the smaller customer_id)."""
    return sales_by_customer(fact, customers).orderBy(F.desc("revenue"), "customer_id").limit(k)


def margin_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    per = _by_product(fact, products, "category")
    return (
        per.groupBy("category").agg(exact_sum("revenue").alias("revenue"), exact_sum("margin").alias("margin"))
        .select("category", "revenue", "margin", _pct("margin", "revenue").alias("margin_pct"))
        .orderBy(F.desc("margin"), "category")
    )


def monthly_margin_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    per = _by_product(with_calendar(fact, "year", "month"), products, "category", "year", "month")
    return (
        per.groupBy("year", "month", "category")
        .agg(exact_sum("revenue").alias("revenue"), exact_sum("margin").alias("margin"))
        .select("year", "month", "category", "revenue", "margin", _pct("margin", "revenue").alias("margin_pct"))
        .orderBy("year", "month", "category")
    )


def _by_customer_attribute(fact: DataFrame, customers: DataFrame, attribute: str) -> DataFrame:
    per = _by_customer(fact).join(customers.select("customer_id", attribute), "customer_id", "inner")
    return per.groupBy(attribute).agg(
        exact_sum("revenue").alias("revenue"),
        exact_sum("margin").alias("margin"),
        F.sum("order_count").cast("bigint").alias("order_count"),
        F.count(F.lit(1)).alias("customers"),
    ).orderBy(F.desc("revenue"), attribute)


def sales_by_country(fact: DataFrame, customers: DataFrame) -> DataFrame:
    return _by_customer_attribute(fact, customers, "country")


def sales_by_segment(fact: DataFrame, customers: DataFrame) -> DataFrame:
    return _by_customer_attribute(fact, customers, "segment")


def active_product_sales(fact: DataFrame, products: DataFrame) -> DataFrame:
    per = _by_product(fact, products, "active")
    return per.groupBy("active").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("units").cast("bigint").alias("units"),
        exact_sum("revenue").alias("revenue"),
        exact_sum("margin").alias("margin"),
        F.sum("order_count").cast("bigint").alias("order_count"),
    ).orderBy(F.desc("active"))


def daily_sales_calendar(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every calendar day with its revenue, margin and orders; zeros on days without orders."""
    per_day = fact.groupBy("date_id").agg(*_measures())
    zero = F.lit(0).cast("decimal(38,2)")
    return (
        calendar.select("date_id", "weekday").join(per_day, "date_id", "left")
        .select(
            "date_id", "weekday",
            F.coalesce("revenue", zero).alias("revenue"),
            F.coalesce("margin", zero).alias("margin"),
            F.coalesce("order_count", F.lit(0).cast("bigint")).alias("order_count"),
        ).orderBy("date_id")
    )


def _top_per_group(df: DataFrame, group: str, key: str, k: int) -> DataFrame:
    """Rows ranked 1..k by revenue within `group` (ties to the smaller `key`).

    Filtering row_number <= k lets Spark apply a group limit before the shuffle.
    """
    w = Window.partitionBy(group).orderBy(F.desc("revenue"), F.col(key))
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_products_per_category(fact: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    per = sales_by_product(fact, products)
    return _top_per_group(per, "category", "sku", k).select(
        "category", "rank", "sku", "units", "revenue", "margin").orderBy("category", "rank")


def top_customers_per_country(fact: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    per = sales_by_customer(fact, customers)
    return _top_per_group(per, "country", "customer_id", k).select(
        "country", "rank", "customer_id", "name", "revenue", "order_count").orderBy("country", "rank")


def customer_order_span(fact: DataFrame) -> DataFrame:
    per = fact.groupBy("customer_id").agg(
        F.min("date_id").alias("first_order"),
        F.max("date_id").alias("last_order"),
        F.count(F.lit(1)).alias("order_count"),
        exact_sum("revenue").alias("revenue"),
    )
    return per.select(
        "customer_id", "first_order", "last_order", "order_count", "revenue",
        half_up_ratio(F.col("revenue"), F.col("order_count")).alias("avg_ticket"),
        F.datediff("last_order", "first_order").alias("active_days"),
    )


def customers_without_orders(fact: DataFrame, customers: DataFrame) -> DataFrame:
    return customers.join(fact.select("customer_id").distinct(), "customer_id", "left_anti").select(
        "customer_id", "name", "country", "segment", "created_at")


def products_without_sales(fact: DataFrame, products: DataFrame) -> DataFrame:
    return products.join(fact.select("sku").distinct(), "sku", "left_anti").select("sku", "category", "cost", "active")


def signup_cohort_revenue(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue by sign-up month cohort and order month."""
    per = fact.groupBy("customer_id", F.trunc("date_id", "month").alias("order_month")).agg(
        exact_sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("order_count"))
    cohorts = customers.select("customer_id", F.trunc("created_at", "month").alias("cohort"))
    return (
        per.join(cohorts, "customer_id", "inner")
        .groupBy("cohort", "order_month")
        .agg(F.count(F.lit(1)).alias("customers"), exact_sum("revenue").alias("revenue"),
             F.sum("order_count").cast("bigint").alias("order_count"))
        .orderBy("cohort", "order_month")
    )


def repeat_customer_share(fact: DataFrame) -> DataFrame:
    """Buyers, buyers with two or more orders, and their percent, per calendar year."""
    per = with_calendar(fact, "year").groupBy("year", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per.groupBy("year")
        .agg(F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("n") >= 2).alias("repeat_buyers"))
        .select("year", "buyers", "repeat_buyers",
                _pct("repeat_buyers", "buyers", result_type="decimal(5,2)").alias("repeat_pct"))
        .orderBy("year")
    )


def negative_margin_orders(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Fact rows sold below their line cost, with the product's unit cost."""
    return (
        fact.where(F.col("margin") < 0)
        .join(products.select("sku", F.col("cost").alias("product_cost")), "sku", "inner")
        .select("order_id", "date_id", "customer_id", "sku", "channel", "revenue", "cost", "margin",
                "product_cost")
    )


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """(year, month, revenue, order_count) per month with orders."""
    return sales_by_period(fact, ["year", "month"]).select("year", "month", "revenue", "order_count")


def revenue_year_over_year(fact: DataFrame) -> DataFrame:
    """Monthly revenue against the same month a year earlier, with growth percent."""
    cur = monthly_revenue(fact).select("year", "month", "revenue")
    prev = cur.select((F.col("year") + 1).cast("smallint").alias("year"), "month",
                      F.col("revenue").alias("prev_revenue"))
    joined = cur.join(prev, ["year", "month"], "left")
    growth = half_up_ratio(F.col("revenue") - F.col("prev_revenue"), F.col("prev_revenue"), factor=100)
    return joined.select("year", "month", "revenue", "prev_revenue", growth.alias("growth_pct")).orderBy(
        "year", "month")


def cumulative_revenue_by_month(fact: DataFrame) -> DataFrame:
    """Monthly revenue and orders with running totals across all years.

    The running window spans the aggregated months only (at most twelve a year).
    """
    per = monthly_revenue(fact)
    w = Window.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per.select(
        "year", "month", "revenue", "order_count",
        F.sum("revenue").over(w).cast("decimal(38,2)").alias("cumulative_revenue"),
        F.sum("order_count").over(w).cast("bigint").alias("cumulative_orders"),
    ).orderBy("year", "month")


#: Skus are dealt into so many blocks, each of which gets the baskets that hold one of its skus.
SKU_BLOCKS = 32


def sku_order(products: DataFrame) -> DataFrame:
    """Every sku with a `place` that rises with it.  Places are new each time, so write the table before it is used."""
    return products.select("sku").orderBy("sku").select("sku", F.monotonically_increasing_id().alias("place"))


def _numbered(places: DataFrame) -> DataFrame:
    """sku and `number`: 0, 1, 2, ... in the order of `place`, whose high bits are the part that a sku lies in."""
    part = F.shiftright("place", 33).alias("part")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = places.groupBy(part).agg(F.count(F.lit(1)).alias("skus")).select(  # one row for each part
        "part", F.coalesce(F.sum("skus").over(before), F.lit(0)).alias("first"))
    return places.select("sku", part, F.col("place").bitwiseAND((1 << 33) - 1).alias("row")).join(firsts, "part").select(
        "sku", (F.col("first") + F.col("row")).cast("int").alias("number"))


def products_bought_together(sales: DataFrame, places: DataFrame, k: int = 10) -> DataFrame:
    """For each sku the `k` others that share the most baskets with it, ties to the smaller sku.

    A basket is the set of skus that a customer has on one day.  `places` is a written `sku_order` of the products.
    A reseller's baskets hold thousands of skus and so millions of pairs.  Whole baskets travel, therefore, and a
    sku's pairs are counted where its baskets meet, one sku at a time.
    """
    skus = _numbered(places)
    baskets = sales.join(skus, "sku").groupBy("customer_id", "date_id").agg(F.collect_set("number").alias("skus"))
    blocks = F.array_distinct(F.transform("skus", lambda number: number % SKU_BLOCKS))
    dealt = baskets.where(F.size("skus") > 1).select("skus", F.explode(blocks).alias("block"))

    def partners(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        lists = rows["skus"].combine_chunks()
        numbers, ends = lists.flatten().to_numpy(), np.append(0, np.cumsum(lists.value_lengths()))
        own = np.flatnonzero(numbers % SKU_BLOCKS == key[0].as_py())
        own = own[np.argsort(numbers[own], kind="stable")]
        held = np.searchsorted(ends, own, "right") - 1  # the basket of each
        found, firsts = np.unique(numbers[own], return_index=True)
        out = []
        for number, its in zip(found, np.split(held, firsts[1:]), strict=True):
            others, counts = np.unique(np.concatenate([numbers[ends[b]:ends[b + 1]] for b in its]), return_counts=True)
            others, counts = others[others != number], counts[others != number]
            most = np.flatnonzero(counts >= np.partition(counts, -k)[-k]) if counts.size > k else np.arange(counts.size)
            most = most[np.argsort(-counts[most], kind="stable")][:k]
            out.append((np.full(most.size, number), np.arange(1, most.size + 1), others[most], counts[most]))
        return pa.table([np.concatenate(column) for column in zip(*out, strict=True)], ["number", "rank", "other", "baskets"]).cast(
            pa.schema([("number", pa.int32()), ("rank", pa.int32()), ("other", pa.int32()), ("baskets", pa.int64())]))

    ranked = dealt.groupBy("block").applyInArrow(partners, "number int, rank int, other int, baskets long")
    others = skus.select(F.col("sku").alias("other_sku"), F.col("number").alias("other"))
    return ranked.join(skus, "number").join(others, "other").select("sku", "rank", "other_sku", "baskets")
