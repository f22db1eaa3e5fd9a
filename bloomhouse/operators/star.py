"""The star schema: calendar, customer and product dimensions, and the order fact.

Joins to the customer and product dimensions are plain equi-joins without
hints.  With adaptive query execution Spark measures the dimension at run time
and broadcasts it only when it is below the broadcast threshold; otherwise the
join stays a sort-merge join and the skew-join rule splits hot keys (one
reseller can hold a tenth of all orders).  The calendar is never joined: its
attributes are functions of the date and are computed on the fact rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bloomhouse.functions.calendar import calendar_columns
from bloomhouse.functions.numeric import line_amount


def date_bounds(staged_orders: DataFrame) -> DataFrame:
    """One row: first_date and last_date of the staged orders (both NULL when there are none)."""
    return staged_orders.agg(F.min("order_date").alias("first_date"), F.max("order_date").alias("last_date"))


def dim_date(staged_orders: DataFrame) -> DataFrame:
    """Gap-free daily calendar from the first to the last staged order date, both included."""
    days = date_bounds(staged_orders).where(F.col("first_date").isNotNull()).select(
        F.explode(F.sequence("first_date", "last_date", F.expr("interval 1 day"))).alias("date_id")
    )
    attrs = calendar_columns(F.col("date_id"))
    return days.select("date_id", *[attrs[c].alias(c) for c in
                                    ["year", "quarter", "month", "month_name", "week", "day", "weekday"]])


def dim_customer(staged_customers: DataFrame) -> DataFrame:
    """Every staged customer, with or without orders; each run replaces the dimension."""
    return staged_customers.select("customer_id", "name", "country", "segment", "created_at")


def dim_product(staged_products: DataFrame) -> DataFrame:
    """Every staged product, active or not; each run replaces the dimension."""
    return staged_products.select("sku", "category", "cost", "active")


def fact_orders(staged_orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Staged orders with a known customer and product, plus line cost and margin.

    cost = product unit cost x quantity; margin = revenue - cost.  Both are exact
    decimals and may be negative.
    """
    unit_cost = products.select("sku", F.col("cost").alias("unit_cost"))
    known = staged_orders.join(customers.select("customer_id"), "customer_id", "left_semi")
    joined = known.join(unit_cost, "sku", "inner")
    line_cost = line_amount(F.col("unit_cost") * F.col("quantity"), "cost", "order_id")
    return joined.withColumn("cost", line_cost).select(
        "order_id",
        "customer_id",
        "sku",
        F.col("order_date").alias("date_id"),
        "quantity",
        "unit_price",
        "revenue",
        "cost",
        line_amount(F.col("revenue") - F.col("cost"), "margin", "order_id").alias("margin"),
        "channel",
    )


def orphan_orders(staged_orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Staged orders left out of the fact because their customer or product is unknown."""
    return key_matches(staged_orders.select("order_id", "customer_id", "sku"), customers, products).where(
        ~F.col("customer_known") | ~F.col("sku_known")
    )


def key_matches(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Orders (order_id, customer_id, sku) with flags telling whether each key is a known dimension key."""
    known_customers = customers.select("customer_id").withColumn("customer_known", F.lit(True))
    known_products = products.select("sku").withColumn("sku_known", F.lit(True))
    return (
        orders.join(known_customers, "customer_id", "left")
        .join(known_products, "sku", "left")
        .select(
            "order_id",
            "customer_id",
            "sku",
            F.coalesce("customer_known", F.lit(False)).alias("customer_known"),
            F.coalesce("sku_known", F.lit(False)).alias("sku_known"),
        )
    )


def missing_foreign_keys(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str | None = None) -> DataFrame:
    """The non-NULL values of `fact_key` that have no row in `dim`, each once."""
    dim_key = dim_key or fact_key
    keys = dim.select(F.col(dim_key).alias(fact_key))
    return fact.where(F.col(fact_key).isNotNull()).select(fact_key).distinct().join(keys, fact_key, "left_anti")


def with_calendar(fact: DataFrame, *parts: str, date_col: str = "date_id") -> DataFrame:
    """The fact with the named calendar attributes of its date added."""
    attrs = calendar_columns(F.col(date_col))
    return fact.select("*", *[attrs[p].alias(p) for p in parts])


def fact_wide(staged_orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Each order with a known customer and product, with its calendar, customer and product attributes.

    This is the table BI tools import.  It holds every column of the fact, so `fact_of_wide` needs no join.
    Customers come last: their names are long, and orders that were already joined with them would carry them along.
    """
    return wide_columns(staged_orders.join(product_attributes(products), "sku", "inner")
                        .join(customer_attributes(customers), "customer_id", "inner"))


def customer_attributes(customers: DataFrame) -> DataFrame:
    """What the wide table shows of a customer."""
    return customers.select("customer_id", F.col("name").alias("customer_name"), "country", "segment")


def product_attributes(products: DataFrame) -> DataFrame:
    """What the wide table shows of a product."""
    return products.select("sku", "category", F.col("cost").alias("product_cost"), F.col("active").alias("product_active"))


def wide_columns(joined: DataFrame, *further: str) -> DataFrame:
    """The columns of the wide table, and `further` ones, from staged orders with their dimensions' attributes."""
    cal = calendar_columns(F.col("order_date"))
    line_cost = line_amount(F.col("product_cost") * F.col("quantity"), "cost", "order_id")
    return joined.withColumn("cost", line_cost).select(
        "order_id",
        "order_date",
        *[cal[part].alias(part) for part in ("year", "quarter", "month", "month_name")],
        "channel",
        "quantity",
        "unit_price",
        "revenue",
        "cost",
        line_amount(F.col("revenue") - F.col("cost"), "margin", "order_id").alias("margin"),
        "customer_id",
        "customer_name",
        "country",
        "segment",
        "sku",
        "category",
        "product_cost",
        "product_active",
        *further,
    )


def fact_of_wide(wide: DataFrame) -> DataFrame:
    """The fact's columns of the wide table."""
    return wide.withColumnRenamed("order_date", "date_id").select(
        "order_id", "customer_id", "sku", "date_id", "quantity", "unit_price", "revenue", "cost", "margin", "channel")


def _resolved(orders: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """`orders` with matched_`key`: the staged key that theirs equals, or else the only one that it is like, or NULL."""
    def plain(column: str) -> Column:
        return F.nullif(F.lower(F.trim(column)), F.lit(""))

    exact = keys.select(F.col(key).alias("same"))
    alike = keys.groupBy(plain(key).alias("plain")).agg(F.min(key).alias("like"), F.count(F.lit(1)).alias("keys")).where("keys = 1")
    return (orders.join(exact, F.col(key) == F.col("same"), "left").join(alike, plain(key) == F.col("plain"), "left")
            .withColumn(f"matched_{key}", F.coalesce("same", "like")).drop("same", "plain", "like", "keys"))


def recoverable_orders(staged_orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Orders left out of the fact only because an id is padded or in the wrong case, with the ids they mean.

    Ids are alike if they are equal without spaces around them and in lower case.  An order is recoverable if each
    of its keys is known or like exactly one known key; blank keys are like no other.
    """
    orphans = orphan_orders(staged_orders, customers, products).select("order_id")
    found = _resolved(_resolved(staged_orders.join(orphans, "order_id", "left_semi"), customers, "customer_id"), products, "sku")
    costs = products.select(F.col("sku").alias("matched_sku"), "cost")
    line_cost = line_amount(F.col("cost") * F.col("quantity"), "cost", "order_id")
    return found.where("matched_customer_id is not null").join(costs, "matched_sku").select(
        "order_id", "customer_id", "sku", "matched_customer_id", "matched_sku", "revenue",
        line_amount(F.col("revenue") - line_cost, "margin", "order_id").alias("margin"))


def all_sales_wide(wide: DataFrame, intake_orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The wide table with the orders of the order app added, told apart by `source`.

    Orders of the app are added if their customer and product are known.  Their amounts can be larger than those of
    the feeds, so amounts have 24 digits.
    """
    amount = "decimal(24,2)"
    cal = calendar_columns(F.col("order_date"))
    known = intake_orders.join(customer_attributes(customers), "customer_id").join(product_attributes(products), "sku")
    added = known.withColumns({
        **{part: cal[part] for part in ("year", "quarter", "month", "month_name")},
        "revenue": (F.col("quantity") * F.col("unit_price")).cast(amount),
        "cost": (F.col("quantity") * F.col("product_cost")).cast(amount),
    }).withColumn("margin", (F.col("revenue") - F.col("cost")).cast(amount))
    own = wide.withColumns({name: F.col(name).cast(amount) for name in ("revenue", "cost", "margin")})
    return own.select(F.lit("warehouse").alias("source"), *wide.columns).unionByName(
        added.select(F.lit("intake").alias("source"), *wide.columns))
