"""Streaming order intake and running aggregates of accepted orders.

`start_intake` validates each micro-batch exactly as a batch run does, against
the store as left by every earlier micro-batch, then appends the accepted
orders.  The store itself is the state: ids stay unique for all time without a
watermark (a watermark would let an old id back in).  Micro-batch names carry
the stream's name because batch ids restart with a new checkpoint.

`start_running_revenue` follows the files that intake writes to the store and keeps
exact totals per key for each intake batch.  Order dates are not bounded in lateness
(any valid date is accepted), so there is no watermark; keys are channels or calendar
days, which stay few.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from bloomhouse.functions.numeric import exact_sum
from bloomhouse.plans.intake import OutcomeLog, run_batch
from bloomhouse.schemas import TOTAL_MONEY
from bloomhouse.sources.intake_store import BATCHED, EMPTY_BATCH, IntakeStore


def start_intake(submissions: DataFrame, store: IntakeStore, log: OutcomeLog, checkpoint: str,
                 stream_name: str = "intake", available_now: bool = True, compact_every: int | None = None) -> StreamingQuery:
    """Validate and store streamed submissions; one writer per store.

    With `compact_every`, the store and the log are compacted after every so many micro-batches.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        run_batch(batch, store, log, f"{stream_name}-{batch_id:012d}")
        if compact_every and (batch_id + 1) % compact_every == 0:
            log.compact()
            store.compact()

    writer = submissions.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_running_revenue(spark: SparkSession, store: IntakeStore, key: str, totals_folder: str,
                          checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the orders and exact revenue per `key` of every intake batch current; `running_revenue` adds them up.

    New files in the store only tell which batches changed.  The totals of those are computed anew from
    the store and replaced, so a batch that is written again counts once.
    """
    spark.createDataFrame([], _totals_schema(key)).drop("batch").write.mode("ignore").parquet(
        f"{totals_folder}/batch={EMPTY_BATCH}")

    def changes(folder: str) -> DataFrame:
        # A batch that was written again has lost its first files; its new ones are listed too.
        return spark.readStream.schema(BATCHED).option("ignoreMissingFiles", "true").parquet(folder).select("batch")

    def replace_totals(changed: DataFrame, batch_id: int) -> None:
        names = [row["batch"] for row in changed.distinct().collect()]  # one for each intake run since the last trigger
        store.movements(names).groupBy(key, "batch").agg(
            F.sum("sign").alias("orders"),
            exact_sum(F.col("sign") * F.col("quantity") * F.col("unit_price")).alias("revenue"),
        ).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(totals_folder)

    writer = (changes(store.rows_folder).unionByName(changes(store.retracted_folder)).writeStream
              .foreachBatch(replace_totals).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def running_revenue(spark: SparkSession, key: str, totals_folder: str) -> DataFrame:
    """Orders and revenue per `key` over all intake batches: `key`, orders, revenue."""
    totals = spark.read.schema(_totals_schema(key)).parquet(totals_folder)
    return totals.groupBy(key).agg(F.sum("orders").alias("orders"), exact_sum("revenue").alias("revenue")).where(
        F.col("orders") > 0)


def _totals_schema(key: str) -> T.StructType:
    return T.StructType([BATCHED[key], T.StructField("orders", T.LongType()), T.StructField("revenue", TOTAL_MONEY),
                         BATCHED["batch"]])
