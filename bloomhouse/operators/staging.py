"""The typed staging layer.

Raw orders go through three filters (blank price, non-positive quantity, badly
shaped date), then rows whose values cannot be typed are set aside in a
quarantine, and finally one version is kept per order id: the latest order
date, ties broken by the smallest customer_id, sku, quantity, unit_price and
normalised channel (and then by the raw text, so the choice never depends on
partitioning).

The latest-version choice is an aggregation, `min(struct(...))` per order id,
not a window: Spark combines it map-side before the shuffle, so an order id
that repeats millions of times costs one row per map task rather than one
giant sorted partition.

Dimension feeds are typed with one narrow projection each.  Their keys must be
unique: the key column carries a check computed in one aggregation per key, so a
repeated key fails the job that reads the dimension.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bloomhouse.functions.numeric import line_amount
from bloomhouse.functions.parsing import (
    is_date_shaped,
    is_non_positive_int_text,
    normalize_channel,
    parse_active_flag,
    parse_int_text,
    parse_iso_date,
    parse_money,
    strip_spaces_or_default,
)
from bloomhouse.schemas import (
    RAW_CUSTOMER_COLUMNS,
    RAW_ORDER_COLUMNS,
    RAW_PRODUCT_COLUMNS,
    UNCATEGORIZED,
    UNKNOWN_ATTRIBUTE,
)


def filter_rule() -> Column:
    """The first staging filter a raw order row fails, or NULL when it passes all three."""
    return (
        F.when(F.col("unit_price").isNull() | (F.col("unit_price") == ""), F.lit("blank_price"))
        .when(is_non_positive_int_text(F.col("quantity")), F.lit("quantity_not_positive"))
        .when(~is_date_shaped(F.col("order_date")), F.lit("bad_date_shape"))
    )


def typed_order_columns() -> dict[str, Column]:
    """Typed quantity, unit_price, order_date and normalised channel of a raw order row."""
    return {
        "q": parse_int_text(F.col("quantity")),
        "p": parse_money(F.col("unit_price")),
        "d": parse_iso_date(F.col("order_date")),
        "ch": normalize_channel(F.col("channel")),
    }


def quarantine_reason() -> Column:
    """The first typing check a (filter-passing) order row fails, given typed columns q, p, d."""
    return (
        F.when(F.col("q").isNull(), F.lit("quantity"))
        .when(F.col("p").isNull(), F.lit("unit_price"))
        .when(F.col("d").isNull(), F.lit("order_date"))
        .when(F.col("customer_id").isNull() | F.col("sku").isNull() | F.col("channel").isNull(),
              F.lit("missing_value"))
    )


def classify_orders(raw: DataFrame, *further: str) -> DataFrame:
    """Raw order rows, and `further` columns, with `rule` (filter that drops the row), `reason` (quarantine cause) and typed values.

    A row with both `rule` and `reason` NULL is a staging candidate.
    """
    return (
        raw.select(*RAW_ORDER_COLUMNS, *further, filter_rule().alias("rule"))
        .select("*", *[c.alias(n) for n, c in typed_order_columns().items()])
        .withColumn("reason", F.when(F.col("rule").isNull(), quarantine_reason()))
    )


def candidate_orders(raw: DataFrame) -> DataFrame:
    """Raw order rows that pass the filters and the quarantine, with their typed values."""
    return classify_orders(raw).where(F.col("rule").isNull() & F.col("reason").isNull())


def version_rank(raw_text: bool = True) -> Column:
    """Ordering key of order versions: the smallest struct is the version that is kept.

    Without `raw_text` it is much smaller.  It then doesn't tell apart versions with the same typed values, which
    give the same staged row.
    """
    typed = [
        (-F.unix_date(F.col("d"))).alias("neg_day"),
        F.col("customer_id"),
        F.col("sku"),
        F.col("q"),
        F.col("p"),
        F.col("ch"),
    ]
    return F.struct(*typed, *[F.col(c).alias(f"raw_{c}") for c in ("quantity", "unit_price", "order_date", "channel")
                              if raw_text])


def latest_versions(candidates: DataFrame) -> DataFrame:
    """One row per order_id: the kept version's ranking struct, as column `kept`."""
    return candidates.groupBy("order_id").agg(F.min(version_rank()).alias("kept"))


def kept_versions(raw: DataFrame) -> DataFrame:
    """`latest_versions` of the staging candidates without their raw text, computed straight from raw rows."""
    return _slim_candidates(raw, "customer_id", "sku", "q", "p", "d", "ch").groupBy("order_id").agg(
        F.min(version_rank(raw_text=False)).alias("kept"))


def kept_dates(raw: DataFrame) -> DataFrame:
    """order_id and order_date of every staged order: the latest date of its candidates.

    A date has a fixed size, so Spark keeps one for each order id and need not sort the rows.
    """
    return _slim_candidates(raw, "d").groupBy("order_id").agg(F.max("d").alias("order_date"))


def _slim_candidates(raw: DataFrame, *columns: str) -> DataFrame:
    """order_id and `columns` of the staging candidates.

    Aggregates that sort their input would sort the raw text too, as Spark moves projections into them; values out of
    `inline` stay as they are.  So do filters on them, which would otherwise parse every raw value again.
    """
    is_candidate = F.col("rule").isNull() & F.col("reason").isNull()
    row = F.struct("order_id", *columns, is_candidate.alias("candidate"))
    return classify_orders(raw).select(F.inline(F.array(row))).where("candidate").drop("candidate")


def staged_from_kept(kept: DataFrame, *further: str) -> DataFrame:
    """Staged order rows, with `further` columns, from `latest_versions` output."""
    k = F.col("kept")
    return kept.select(
        "order_id",
        k["customer_id"].alias("customer_id"),
        k["sku"].alias("sku"),
        k["q"].alias("quantity"),
        k["p"].alias("unit_price"),
        F.date_from_unix_date(-k["neg_day"]).alias("order_date"),
        k["ch"].alias("channel"),
        line_amount(k["q"] * k["p"], "revenue", "order_id").alias("revenue"),
        *further,
    )


def stage_orders(raw: DataFrame) -> DataFrame:
    """Clean, type and deduplicate raw orders; revenue = quantity x unit_price."""
    return staged_from_kept(kept_versions(raw))


def unique_key_rows(raw: DataFrame, key: str, table: str, columns: list[str]) -> DataFrame:
    """The rows of `raw` with a non-NULL `key`, failing the job if a key value occurs twice.

    One aggregation per key (combined map-side; the dimension is small and unique keys
    cannot be skewed) counts the rows; the key column itself carries the check, so the
    job raises as soon as a repeated key is read and no separate pass is needed.
    """
    others = [c for c in columns if c != key]
    grouped = raw.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("_rows"), F.first(F.struct(*others)).alias("_row"))
    checked_key = F.when(
        F.col("_rows") > 1,
        F.raise_error(F.format_string(f"{table}: {key} %s occurs %d times", F.col(key), F.col("_rows"))),
    ).otherwise(F.col(key))
    return grouped.select(checked_key.cast("string").alias(key), *[F.col("_row")[c].alias(c) for c in others]).select(
        *columns)


def classify_customers(raw: DataFrame) -> DataFrame:
    """Typed customer rows with a `quarantined` flag."""
    created = parse_iso_date(F.col("created_at"))
    return raw.select(
        "customer_id",
        "name",
        strip_spaces_or_default(F.col("country"), UNKNOWN_ATTRIBUTE).alias("country"),
        strip_spaces_or_default(F.col("segment"), UNKNOWN_ATTRIBUTE).alias("segment"),
        created.alias("created_at"),
        (created.isNull() | F.col("customer_id").isNull() | F.col("name").isNull()).alias("quarantined"),
    )


def stage_customers(raw: DataFrame, check_keys: bool = True) -> DataFrame:
    """Typed customers: blank country and segment become 'Unknown'; unparsable rows are left out.

    With `check_keys`, a customer_id on more than one raw row fails the job.
    """
    rows = raw.select(*RAW_CUSTOMER_COLUMNS)
    if check_keys:
        rows = unique_key_rows(rows, "customer_id", "raw_customers", RAW_CUSTOMER_COLUMNS)
    return classify_customers(rows).where(~F.col("quarantined")).drop("quarantined")


def classify_products(raw: DataFrame) -> DataFrame:
    """Typed product rows with a `quarantined` flag."""
    cost = parse_money(F.col("cost"))
    return raw.select(
        "sku",
        strip_spaces_or_default(F.col("category"), UNCATEGORIZED).alias("category"),
        cost.alias("cost"),
        parse_active_flag(F.col("active")).alias("active"),
        (cost.isNull() | F.col("sku").isNull()).alias("quarantined"),
    )


def stage_products(raw: DataFrame, check_keys: bool = True) -> DataFrame:
    """Typed products: blank category becomes 'Uncategorized'; cost parsed; active flag parsed.

    With `check_keys`, a sku on more than one raw row fails the job.
    """
    rows = raw.select(*RAW_PRODUCT_COLUMNS)
    if check_keys:
        rows = unique_key_rows(rows, "sku", "raw_products", RAW_PRODUCT_COLUMNS)
    return classify_products(rows).where(~F.col("quarantined")).drop("quarantined")
