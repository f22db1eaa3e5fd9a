"""Data-quality operators: where each raw row went, and which rows break a rule.

Spark's Parquet tables cannot enforce primary keys, NOT NULL or CHECK
constraints, so these operators return the violating rows and the refresh
gates every layer on them.  All of them are aggregations or narrow
projections; none collects data to the driver.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bloomhouse.functions.parsing import (
    is_date_shaped,
    is_non_positive_int_text,
    parse_int_text,
    parse_iso_date,
    parse_money,
)
from bloomhouse.operators.star import key_matches
from bloomhouse.operators.staging import (
    candidate_orders,
    classify_orders,
    latest_versions,
    stage_orders,
    version_rank,
)
from bloomhouse.schemas import (
    KNOWN_CHANNELS,
    RAW_CUSTOMER_COLUMNS,
    RAW_ORDER_COLUMNS,
    RAW_PRODUCT_COLUMNS,
)


def filtered_orders(raw: DataFrame) -> DataFrame:
    """Raw order rows dropped by a staging filter, with the first `rule` they fail."""
    return classify_orders(raw).where(F.col("rule").isNotNull()).select(*RAW_ORDER_COLUMNS, "rule")


def quarantined_orders(raw: DataFrame) -> DataFrame:
    """Raw order rows that pass the filters but hold a value that cannot be typed, with the `reason`."""
    return (
        classify_orders(raw)
        .where(F.col("rule").isNull() & F.col("reason").isNotNull())
        .select(*RAW_ORDER_COLUMNS, "reason")
    )


def quarantined_customers(raw: DataFrame) -> DataFrame:
    """Raw customer rows left out of staging, with the first failing check as `reason`."""
    reason = (
        F.when(F.col("customer_id").isNull(), F.lit("customer_id"))
        .when(F.col("name").isNull(), F.lit("name"))
        .when(parse_iso_date(F.col("created_at")).isNull(), F.lit("created_at"))
    )
    return raw.select(*RAW_CUSTOMER_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def quarantined_products(raw: DataFrame) -> DataFrame:
    """Raw product rows left out of staging, with the first failing check as `reason`."""
    reason = F.when(F.col("sku").isNull(), F.lit("sku")).when(parse_money(F.col("cost")).isNull(), F.lit("cost"))
    return raw.select(*RAW_PRODUCT_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


REPEAT_CHUNK = 4096


def _repeat_rows(df: DataFrame, times: Column) -> DataFrame:
    """Each row of `df` repeated `times` times (rows with times <= 0 disappear).

    Copies are generated in chunks of at most REPEAT_CHUNK, so a row repeated a
    billion times never builds an array of a billion elements.
    """
    chunks = (
        df.where(times > 0).withColumn("_times", times.cast("long"))
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"),
                                                   F.floor((F.col("_times") - 1) / REPEAT_CHUNK).cast("long"))))
    )
    size = F.least(F.lit(REPEAT_CHUNK).cast("long"), F.col("_times") - F.col("_chunk") * REPEAT_CHUNK)
    return (chunks.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), size)))
            .drop("_times", "_chunk", "_copy"))


def superseded_orders(raw: DataFrame) -> DataFrame:
    """Order versions that passed cleaning but lost to the kept version, with `kept_date`.

    Most order ids are sent once and have nothing to report, so the rows of the others are picked first.  Identical
    ones are then counted (a map-side combinable aggregation), the kept version of each order id is chosen from
    those counted rows, and every copy except one copy of the kept row is emitted.
    """
    sent_again = raw.groupBy("order_id").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("order_id")
    versions = candidate_orders(raw.join(sent_again, "order_id", "left_semi")).groupBy(
        *RAW_ORDER_COLUMNS, "q", "p", "d", "ch").agg(F.count(F.lit(1)).alias("n"))
    kept = latest_versions(versions)
    matched = versions.join(kept, "order_id", "inner").withColumn("is_kept", version_rank() == F.col("kept"))
    emitted = matched.select(
        *RAW_ORDER_COLUMNS,
        F.date_from_unix_date(-F.col("kept")["neg_day"]).alias("kept_date"),
        (F.col("n") - F.when(F.col("is_kept"), 1).otherwise(0)).alias("times"),
    )
    return _repeat_rows(emitted, F.col("times")).drop("times")


def order_version_history(raw: DataFrame) -> DataFrame:
    """Per order id sent more than once: versions, distinct rows, and the order_date that was kept.

    Staging keeps the latest date of an order id's candidates, so the distinct rows tell it without a join.
    """
    per_row = raw.groupBy(*RAW_ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    is_candidate = F.col("order_id").isNotNull() & F.col("rule").isNull() & F.col("reason").isNull()
    dated = classify_orders(per_row, "n").select("order_id", "n", F.when(is_candidate, F.col("d")).alias("d"))
    return dated.groupBy("order_id").agg(
        F.sum("n").alias("versions"), F.count(F.lit(1)).alias("distinct_rows"), F.max("d").alias("kept_date")
    ).where(F.col("versions") >= 2)


def repeated_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values of `df` that are NULL or occur on more than one row, with their row counts."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col(key).isNull() | (F.col("rows") > 1))
        .select(F.lit(table_name).alias("table_name"), F.col(key).alias("key_value"), "rows")
    )


def repeated_dimension_keys(raw_customers: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Primary-key check of both dimension feeds; an empty result means both keys are valid."""
    return repeated_keys(raw_customers, "customer_id", "raw_customers").unionByName(
        repeated_keys(raw_products, "sku", "raw_products")
    )


def null_counts(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """(table_name, column_name, null_rows) for each of `columns`, zero counts included."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], columns, "column_name", "null_rows").select(
        F.lit(table_name).alias("table_name"), "column_name", "null_rows"
    )


def not_null_violations(raw_orders: DataFrame, raw_customers: DataFrame, raw_products: DataFrame) -> DataFrame:
    """NULL counts of every column of the three raw feeds."""
    return (
        null_counts(raw_orders, "raw_orders", RAW_ORDER_COLUMNS)
        .unionByName(null_counts(raw_customers, "raw_customers", RAW_CUSTOMER_COLUMNS))
        .unionByName(null_counts(raw_products, "raw_products", RAW_PRODUCT_COLUMNS))
    )


def _failures(df: DataFrame, table_name: str, key: str, checks: dict[str, Column]) -> DataFrame:
    """One row per (row, column) whose check is true, found in a single pass over `df`."""
    hits = F.array(*[
        F.when(failed, F.struct(F.lit(col).alias("column_name"), F.col(col).alias("value")))
        for col, failed in checks.items()
    ])
    return (
        df.select(F.col(key).alias("row_key"), F.explode(F.array_compact(hits)).alias("hit"))
        .select(F.lit(table_name).alias("table_name"), F.col("hit.column_name").alias("column_name"),
                "row_key", F.col("hit.value").alias("value"))
    )


def uncastable_values(raw_orders: DataFrame, raw_customers: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Every non-NULL raw value that fails its staged type, by feed and column; filters are ignored."""
    q, p, d = F.col("quantity"), F.col("unit_price"), F.col("order_date")
    orders = _failures(raw_orders, "raw_orders", "order_id", {
        "quantity": q.isNotNull() & parse_int_text(q).isNull(),
        "unit_price": p.isNotNull() & (p != "") & parse_money(p).isNull(),
        "order_date": d.isNotNull() & parse_iso_date(d).isNull(),
    })
    c = F.col("created_at")
    customers = _failures(raw_customers, "raw_customers", "customer_id", {
        "created_at": c.isNotNull() & parse_iso_date(c).isNull(),
    })
    k = F.col("cost")
    products = _failures(raw_products, "raw_products", "sku", {
        "cost": k.isNotNull() & parse_money(k).isNull(),
    })
    return orders.unionByName(customers).unionByName(products)


def channel_value_audit(raw_orders: DataFrame) -> DataFrame:
    """Each distinct raw channel spelling with its normalised form, row count and whether it is known."""
    normalized = F.lower(F.trim(F.col("raw_value")))
    return (
        raw_orders.groupBy(F.col("channel").alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "raw_value",
            normalized.alias("normalized"),
            "rows",
            F.coalesce(normalized.isin(*KNOWN_CHANNELS), F.lit(False)).alias("known"),
        )
    )


def _order_rule_counts(raw_orders: DataFrame) -> DataFrame:
    """One row of counts over raw orders: rows hit by each filter (independently), filtered,
    quarantined and candidate rows, and the number of order ids kept from the candidates."""
    c = classify_orders(raw_orders)
    candidate = F.col("rule").isNull() & F.col("reason").isNull()
    return c.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("unit_price").isNull() | (F.col("unit_price") == "")).alias("blank_price"),
        F.count_if(is_non_positive_int_text(F.col("quantity"))).alias("quantity_not_positive"),
        F.count_if(~is_date_shaped(F.col("order_date"))).alias("bad_date_shape"),
        F.count_if(F.col("rule").isNotNull()).alias("filtered"),
        F.count_if(F.col("rule").isNull() & F.col("reason").isNotNull()).alias("quarantined"),
        F.count_if(candidate).alias("candidates"),
        F.count_distinct(F.when(candidate, F.col("order_id"))).alias("kept_ids"),
        F.max(candidate & F.col("order_id").isNull()).alias("null_id_kept"),
    )


def _superseded(counts: DataFrame) -> Column:
    """Candidate rows minus kept rows (a NULL order id is one more kept group)."""
    null_group = F.when(F.coalesce(F.col("null_id_kept"), F.lit(False)), 1).otherwise(0)
    return (F.col("candidates") - F.col("kept_ids") - null_group).alias("superseded")


def _is_imputed(col: str) -> Column:
    return F.nullif(F.trim(F.col(col)), F.lit("")).isNull()


def _customer_counts(raw_customers: DataFrame) -> DataFrame:
    staged = (parse_iso_date(F.col("created_at")).isNotNull() & F.col("customer_id").isNotNull()
              & F.col("name").isNotNull())
    return raw_customers.agg(
        F.count_if(staged & _is_imputed("country")).alias("imputed_country"),
        F.count_if(staged & _is_imputed("segment")).alias("imputed_segment"),
        F.count_if(~staged).alias("quarantined_customers"),
    )


def _product_counts(raw_products: DataFrame) -> DataFrame:
    staged = parse_money(F.col("cost")).isNotNull() & F.col("sku").isNotNull()
    return raw_products.agg(
        F.count_if(staged & _is_imputed("category")).alias("imputed_category"),
        F.count_if(~staged).alias("quarantined_products"),
    )


def cleaning_report(raw_orders: DataFrame, raw_customers: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Rows hit by each cleaning rule, one row per rule, zero counts included."""
    counts = _order_rule_counts(raw_orders)
    o = counts.select("blank_price", "quantity_not_positive", "bad_date_shape", "quarantined",
                      _superseded(counts))
    cust = _customer_counts(raw_customers)
    prod = _product_counts(raw_products)
    rows = (
        o.unpivot([], o.columns, "rule", "rows")
        .unionByName(cust.unpivot([], cust.columns, "rule", "rows"))
        .unionByName(prod.unpivot([], prod.columns, "rule", "rows"))
    )
    return rows.select("rule", F.col("rows").cast("bigint").alias("rows"))


def order_flow(raw_orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One row reconciling raw order rows with the fact: filtered, quarantined, superseded, staged,
    orphaned and fact counts, which always satisfy raw = filtered + quarantined + superseded + staged
    and staged = orphaned + fact."""
    counts = _order_rule_counts(raw_orders)
    flow = counts.select("raw_rows", "filtered", "quarantined", _superseded(counts))
    matches = key_matches(stage_orders(raw_orders).select("order_id", "customer_id", "sku"), customers, products)
    star = matches.agg(
        F.count(F.lit(1)).alias("staged"),
        F.count_if(~(F.col("customer_known") & F.col("sku_known"))).alias("orphaned"),
        F.count_if(F.col("customer_known") & F.col("sku_known")).alias("fact"),
    )
    pairs = flow.unpivot([], flow.columns, "metric", "n").unionByName(
        star.unpivot([], star.columns, "metric", "n")
    )
    order = ["raw_rows", "filtered", "quarantined", "superseded", "staged", "orphaned", "fact"]
    return pairs.agg(*[
        F.coalesce(F.max(F.when(F.col("metric") == m, F.col("n"))), F.lit(0)).cast("bigint").alias(m)
        for m in order
    ])


def check_intake_store(store: DataFrame) -> DataFrame:
    """(order_id, rule) for each rule a stored intake row breaks: duplicate_key, not_null,
    quantity_range or price_range.  An empty result means the store is valid."""
    dup = (
        store.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("order_id").isNull() | (F.col("n") > 1))
        .select("order_id", F.lit("duplicate_key").alias("rule"))
    )
    cols = ["order_id", "customer_id", "sku", "quantity", "unit_price", "order_date", "channel", "created_at"]
    any_null = F.greatest(*[F.col(c).isNull() for c in cols])
    rules = F.array(
        F.when(any_null, F.lit("not_null")),
        F.when(F.col("quantity") <= 0, F.lit("quantity_range")),
        F.when(F.col("unit_price") < 0, F.lit("price_range")),
    )
    row_rules = store.select("order_id", F.explode(F.array_compact(rules)).alias("rule"))
    return dup.unionByName(row_rules).distinct()
