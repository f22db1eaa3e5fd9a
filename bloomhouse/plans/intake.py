"""Intake runs: validate a batch of submissions against the store, record outcomes, append accepted orders.

Outcomes are written before the store is touched, and the accepted rows are
read back from the written outcomes, so appending cannot change what the
outcomes say (a lazily re-evaluated plan would otherwise see its own rows in
the store and call them duplicates).  Outcomes and appended rows are both
written to a partition named after the batch with overwrite, which makes a
retried batch idempotent.
"""

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bloomhouse.operators import intake
from bloomhouse.sources.batches import Batches, bucket_of
from bloomhouse.sources.intake_store import IntakeStore

EVALUATED = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("missing", T.ArrayType(T.StringType())),
    T.StructField("customer_id", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(12, 2)),
    T.StructField("order_date", T.DateType()),
    T.StructField("channel", T.StringType()),
    T.StructField("overrides", T.BooleanType()),
    T.StructField("batch", T.StringType()),
])


def lookup_key() -> Column:
    """What decides the bucket of a submission's record."""
    return F.coalesce(F.col("order_id"), F.col("seq").cast("string"))


class OutcomeLog:
    """Evaluated submissions of every batch, in hash buckets of their order id.

    A submission that is delivered again has the same order id, and one without an id lies in the bucket of its
    seq, so whatever can concern a batch is in the buckets of the batch's own submissions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.batches = Batches(spark, self.folder, T.StructType(EVALUATED.fields[:-1]), key=lookup_key())

    def records(self, exclude: str | None = None, buckets: list[int] | None = None) -> DataFrame:
        """Every record of every batch except `exclude`, or those in `buckets`."""
        return self.batches.read(exclude, buckets).drop("bucket")

    def read(self, exclude: str | None = None) -> DataFrame:
        """The current outcome of every seq: its record from the latest batch that wrote one."""
        return _latest_records(self.records(exclude))

    def batch(self, name: str) -> DataFrame:
        return self.records().where(F.col("batch") == F.lit(name))

    def write(self, evaluated: DataFrame, name: str) -> None:
        self.batches.write(evaluated, name)

    def compact(self) -> bool:
        """Fold finished batches together, keeping the current outcome of every seq."""
        return self.batches.fold(lambda rows: _latest_records(rows, "batch", "bucket"))


def _latest_records(records: DataFrame, *further: str) -> DataFrame:
    columns = [f.name for f in EVALUATED.fields if f.name not in ("seq", "batch")]
    latest = records.groupBy("seq").agg(F.max_by(F.struct(*columns, *further), "batch").alias("r"))
    return latest.select("seq", "r.*")


def _judged_after(arrived: DataFrame, store: IntakeStore, log: OutcomeLog, name: str) -> DataFrame:
    """The outcomes of new submissions, and the earlier acceptances that they turn into duplicates (`overrides`)."""
    buckets = [row[0] for row in arrived.select(bucket_of(lookup_key())).distinct().collect()]  # at most BUCKETS
    earlier = log.records(exclude=name, buckets=buckets)
    seen = earlier.select("seq").join(arrived.select("seq"), "seq", "left_semi")
    checked = arrived.join(seen, "seq", "left_anti")
    evaluated, overridden = intake.judge(checked, store.base_ids(), earlier)
    demoted = overridden.select(
        "seq", "received_at", "order_id", F.lit("duplicate").alias("status"), F.lit("duplicate_id").alias("reason"),
        F.array().cast("array<string>").alias("missing"),
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in EVALUATED.fields[6:12]],
        F.lit(True).alias("overrides"),
    )
    return evaluated.withColumn("overrides", F.lit(False)).unionByName(demoted)


def run_batch(submissions: DataFrame, store: IntakeStore, log: OutcomeLog, name: str) -> DataFrame:
    """Validate `submissions`, record their outcomes as batch `name` and append the accepted orders.

    Messages whose seq already has an outcome in another batch are redeliveries and are
    skipped.  A submission that was sent before an already accepted one with the same order
    id (a smaller seq arriving late) takes the id over: the earlier acceptance is recorded
    as a duplicate in this batch and its stored row is retracted.  Returns the outcomes of
    this batch's submissions.
    """
    # The parsed and validated batch feeds the lookups, the winners and the overrides; it is kept
    # until the outcomes are written (recomputed from its lineage if a block is lost).
    arrived = intake.validate(intake.parse_submissions(submissions)).persist(StorageLevel.MEMORY_AND_DISK)
    follows = log.batches.has_others(name)  # a first batch, often a large backlog, has no earlier outcomes to look up
    try:
        if follows:
            log.write(_judged_after(arrived, store, log, name), name)
        else:
            log.write(intake.judge(arrived, store.base_ids(), None)[0].withColumn("overrides", F.lit(False)), name)
    finally:
        arrived.unpersist()
    written = log.batch(name)
    own = written.where(~F.col("overrides"))
    store.append(intake.accepted_rows(own, with_seq=True), name)
    demoted_seqs = written.where("overrides").select("seq")
    if follows and demoted_seqs.limit(1).count() > 0:
        withdrawn = store.appended(exclude=name).join(demoted_seqs, "seq", "left_semi")
    else:
        withdrawn = store.appended(exclude=name).limit(0)
    store.retract(withdrawn.drop("batch"), name)
    return intake.outcomes(own)
