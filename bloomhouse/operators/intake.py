"""Order intake: validate submitted orders, reject duplicate ids, append accepted rows to the store.

Submissions arrive as JSON payloads in an envelope (seq, received_at,
payload); a smaller seq is earlier.  The rules apply in a fixed order and the
first failure names the outcome:

    missing_fields         a field is absent, JSON null or only white space
    bad_number             quantity is not a whole number in int range, or
                           unit_price is not a finite number fitting decimal(12,2)
    quantity_not_positive  quantity <= 0
    negative_price         unit_price below zero before rounding
    bad_date               order_date is not exactly a real yyyy-m-d date
    bad_channel            the lower-cased (untrimmed) channel is not a known channel
    duplicate_id           the id is already stored, or an earlier valid submission
                           in the same input took it; a rejected submission reserves nothing

Intake rules differ on purpose from the batch cleaning rules (for example a
padded channel is rejected here but trimmed by staging).

The duplicate check is one aggregation (earliest valid seq per order id,
combined map-side) and an anti join with the store's ids, so a hot order id
does not gather its submissions in one task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bloomhouse.functions.parsing import (
    is_blank,
    is_negative_number,
    parse_intake_date,
    parse_intake_price,
    parse_int_text,
)
from bloomhouse.functions.timeparts import utc_day, utc_iso_timestamp
from bloomhouse.functions.numeric import exact_sum, half_up_ratio
from bloomhouse.schemas import INTAKE_FIELDS, KNOWN_CHANNELS

# The payload stands in an array before a closing element, so text after the object is noticed.
PAYLOADS = f"array<struct<{', '.join(f'{f}: string' for f in INTAKE_FIELDS)}, closing: boolean>>"
CLOSING = ',{"closing":true}]'
# A string, or else a number value with the next double quote after it.
STRING_OR_NUMBER = (r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(?<![\w.+-])(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)'
                    r'(?=[ \t\r\n]*[,}][^"]*+("))')
# Outside strings, a number value comes after one of these marks or begins the text; inside strings this may match too.
MAY_HOLD_NUMBERS = r"(?:^|[:,\[])[ \t\r\n]*-?[0-9]"
# Strict JSON: no single quotes, no NaN or Infinity tokens.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}
STORE_COLUMNS = ["order_id", "customer_id", "sku", "quantity", "unit_price", "order_date", "channel", "created_at"]


def parse_submissions(submissions: DataFrame) -> DataFrame:
    """One row per seq (redelivered copies dropped) with the seven payload fields as text.

    A payload that is not one JSON object reads as an empty object.  JSON numbers and
    booleans keep their text; JSON null reads as absent.
    """
    unique = submissions.dropDuplicates(["seq"])
    items = F.from_json(F.concat(F.lit("["), _quoted_numbers(F.col("payload")), F.lit(CLOSING)), PAYLOADS, JSON_OPTIONS)
    read = unique.select("seq", "received_at", items.alias("items"))
    whole = (F.size("items") == 2) & F.get("items", F.lit(1))["closing"]
    body = F.when(whole, F.get("items", F.lit(0)))
    return read.select("seq", "received_at", *[body[f].alias(f) for f in INTAKE_FIELDS])


def _quoted_numbers(json: Column) -> Column:
    """JSON text with its numbers in double quotes: the JSON reader would rewrite 1.10 as 1.1.

    Most payloads hold only strings.  The short test before it spares them the costly replacement.
    """
    # Of each match either the string or the number is empty; the added quote serves the last number.
    marked = F.regexp_replace(F.concat(json, F.lit('"')), STRING_OR_NUMBER, "$1$3$2$3")
    return F.when(json.rlike(MAY_HOLD_NUMBERS), marked.substr(F.lit(1), F.length(marked) - 1)).otherwise(json)


def validate(parsed: DataFrame) -> DataFrame:
    """Parsed submissions with `missing`, typed values (q, p, d, ch) and the validation `reason`.

    `reason` is NULL for a submission that passes every rule but the duplicate check.
    """
    missing = F.array_compact(F.array(*[F.when(is_blank(F.col(f)), F.lit(f)) for f in INTAKE_FIELDS]))
    typed = parsed.select(
        "*",
        missing.alias("missing"),
        parse_int_text(F.col("quantity")).alias("q"),
        parse_intake_price(F.col("unit_price")).alias("p"),
        parse_intake_date(F.col("order_date")).alias("d"),
        F.lower(F.col("channel")).alias("ch"),
    )
    reason = (
        F.when(F.size("missing") > 0, F.lit("missing_fields"))
        .when(F.col("q").isNull() | F.col("p").isNull(), F.lit("bad_number"))
        .when(F.col("q") <= 0, F.lit("quantity_not_positive"))
        .when(is_negative_number(F.col("unit_price")), F.lit("negative_price"))
        .when(F.col("d").isNull(), F.lit("bad_date"))
        .when(~F.col("ch").isin(*KNOWN_CHANNELS), F.lit("bad_channel"))
    )
    # Filters on values out of `inline` are not moved below it, where they would parse the payload again for each field.
    return typed.withColumn("reason", reason).select(F.inline(F.array(F.struct("*"))))


def evaluate(submissions: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Every submission with its outcome and, for accepted ones, the typed values to store.

    `stored_ids` holds the order_id column of the store as it was before these submissions.
    """
    evaluated, _ = evaluate_after(submissions, stored_ids, None)
    return evaluated


def _accepted_before(history: DataFrame, order_ids: DataFrame) -> DataFrame:
    """(order_id, seq, received_at) of earlier submissions whose current outcome is accepted.

    `history` holds outcome records (seq, order_id, status, received_at, batch); a seq's
    current outcome is its record from the latest batch.  Only records of `order_ids` are
    read, so the lookup grows with the batch, not with the history.
    """
    relevant = history.join(order_ids, "order_id", "left_semi")
    current = relevant.groupBy("seq").agg(
        F.max_by(F.struct("order_id", "status", "received_at"), "batch").alias("r"))
    return current.where(F.col("r.status") == "accepted").select(
        F.col("r.order_id").alias("order_id"), "seq", F.col("r.received_at").alias("received_at"))


def evaluate_after(submissions: DataFrame, stored_ids: DataFrame,
                   history: DataFrame | None) -> tuple[DataFrame, DataFrame | None]:
    """Evaluate submissions that follow earlier ones, whose outcome records are `history`.

    A valid submission with a smaller seq than an earlier acceptance of its order id was
    sent first, so it wins: it is accepted, and the earlier acceptance is returned in the
    second result to be turned into a duplicate.  Ids in `stored_ids` are taken for good.
    """
    return judge(validate(parse_submissions(submissions)), stored_ids, history)


def judge(checked: DataFrame, stored_ids: DataFrame,
          history: DataFrame | None) -> tuple[DataFrame, DataFrame | None]:
    """`evaluate_after` for submissions already passed through `validate`."""
    valid = checked.where(F.col("reason").isNull())
    first = valid.groupBy("order_id").agg(F.min("seq").alias("seq"))
    # The store can be far larger than a batch: keep only its ids that occur in the batch
    # (a semi join whose small side Spark may broadcast), so the store is never shuffled.
    taken = stored_ids.select("order_id").join(first.select("order_id"), "order_id", "left_semi")
    free = first.join(taken, "order_id", "left_anti")
    overridden = None
    if history is not None:
        before = _accepted_before(history, first.select("order_id")).select(
            "order_id", F.col("seq").alias("seq_before"), F.col("received_at").alias("received_before"))
        free = free.join(before, "order_id", "left")
        overridden = free.where(F.col("seq_before").isNotNull() & (F.col("seq") < F.col("seq_before"))).select(
            F.col("seq_before").alias("seq"), F.col("received_before").alias("received_at"), "order_id")
        free = free.where(F.col("seq_before").isNull() | (F.col("seq") < F.col("seq_before")))
    winners = free.select("seq", F.lit(True).alias("first_free"))
    marked = checked.join(winners, "seq", "left")
    status = (
        F.when(F.col("reason").isNotNull(), F.lit("invalid"))
        .when(F.col("first_free"), F.lit("accepted"))
        .otherwise(F.lit("duplicate"))
    )
    reason = F.when(F.col("reason").isNotNull(), F.col("reason")).when(
        F.col("first_free").isNull(), F.lit("duplicate_id"))
    evaluated = marked.select(
        "seq", "received_at", "order_id", status.alias("status"), reason.alias("reason"), "missing",
        "customer_id", "sku", F.col("q").alias("quantity"), F.col("p").alias("unit_price"),
        F.col("d").alias("order_date"), F.col("ch").alias("channel"),
    )
    return evaluated, overridden


def outcomes(evaluated: DataFrame) -> DataFrame:
    """The outcome columns: seq, order_id, status, reason, missing."""
    return evaluated.select("seq", "order_id", "status", "reason", "missing")


def accepted_rows(evaluated: DataFrame, with_seq: bool = False) -> DataFrame:
    """Accepted submissions as store rows; created_at is the time the message was received."""
    extra = ["seq"] if with_seq else []
    return evaluated.where(F.col("status") == "accepted").select(
        "order_id", "customer_id", "sku", "quantity", "unit_price", "order_date", "channel",
        F.col("received_at").alias("created_at"), *extra,
    )


def intake_outcome_counts(evaluated: DataFrame) -> DataFrame:
    """Submissions per UTC day of receipt and reason ('accepted' for accepted), with the day's share."""
    per = evaluated.groupBy(
        utc_day(F.col("received_at")).alias("day"),
        F.coalesce(F.col("reason"), F.lit("accepted")).alias("reason"),
    ).agg(F.count(F.lit(1)).alias("submissions"))
    day_total = F.sum("submissions").over(Window.partitionBy("day"))
    return per.select(
        "day", "reason", "submissions",
        half_up_ratio(F.col("submissions"), day_total, factor=100, result_type="decimal(5,2)").alias("share"),
    ).orderBy("day", "reason")


def recent_orders(store: DataFrame, k: int = 100) -> DataFrame:
    """The `k` most recently stored orders (by storage time; ties to the smaller order_id)."""
    return store.select(*STORE_COLUMNS).orderBy(F.desc("created_at"), "order_id").limit(k)


def order_json(store: DataFrame) -> DataFrame:
    """(order_id, json): each stored order as one compact JSON object keyed by column name.

    Dates are YYYY-MM-DD and created_at is YYYY-MM-DDTHH:MM:SS.ffffffZ in UTC; the
    price keeps its two decimals.
    """
    body = F.struct(
        "order_id", "customer_id", "sku", "quantity", "unit_price",
        F.col("order_date").cast("string").alias("order_date"),
        "channel",
        utc_iso_timestamp(F.col("created_at")).alias("created_at"),
    )
    return store.select("order_id", F.to_json(body, {"ignoreNullFields": "false"}).alias("json"))


def store_daily(store: DataFrame) -> DataFrame:
    """Orders, units and revenue stored per UTC day of created_at."""
    return store.groupBy(utc_day(F.col("created_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        exact_sum((F.col("quantity") * F.col("unit_price"))).alias("revenue"),
    ).orderBy("day")


def accepted_revenue(rows: DataFrame, key: str) -> DataFrame:
    """Orders and exact revenue of stored intake rows per `key` (channel or order_date)."""
    return rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("orders"),
        exact_sum(F.col("quantity") * F.col("unit_price")).alias("revenue"),
    )
