"""Incremental staging of raw orders.

Each micro-batch of raw order rows is cleaned by the staging rules.  Its
quarantined rows are appended to the quarantine table and its surviving
versions are reduced to the best version per order id, which is upserted into
the staged table.

The staged table is merge-on-read: every micro-batch writes its best versions
as one partition, and readers keep, per order id, the best version over all
partitions (`min` of the version ranking, an aggregation Spark combines
map-side).  The ranking makes the merge order-free, so an older version that
arrives late never replaces a newer one, and a replayed micro-batch rewrites
its own partition with the same rows.  `compact` folds the partitions into one
snapshot partition when the log grows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from bloomhouse.operators.staging import candidate_orders, classify_orders, latest_versions, staged_from_kept
from bloomhouse.schemas import RAW_ORDER_COLUMNS


class IncrementalStagedOrders:
    """The staged orders table kept current from a stream of raw order rows."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.versions = f"{self.folder}/versions"
        self.snapshots = f"{self.folder}/snapshots"
        self.quarantine = f"{self.folder}/quarantine"

    def upsert(self, raw_batch: DataFrame, name: str) -> None:
        """Merge one batch of raw rows; rewriting the same batch `name` gives the same table."""
        classified = classify_orders(raw_batch.select(*RAW_ORDER_COLUMNS))
        quarantined = classified.where(F.col("rule").isNull() & F.col("reason").isNotNull()).select(
            *RAW_ORDER_COLUMNS, "reason")
        quarantined.write.mode("overwrite").parquet(f"{self.quarantine}/batch={name}")
        best = latest_versions(candidate_orders(raw_batch.select(*RAW_ORDER_COLUMNS)))
        best.write.mode("overwrite").parquet(f"{self.versions}/batch={name}")

    def _latest_snapshot(self) -> str | None:
        try:
            marks = self.spark.read.parquet(self.snapshots).select("upto").distinct()
        except AnalysisException:
            return None
        row = marks.agg(F.max("upto").alias("upto")).first()
        return row["upto"] if row else None

    def kept(self) -> DataFrame:
        """The best version per order id: the latest snapshot plus every batch written after it."""
        versions = self.spark.read.parquet(self.versions)
        upto = self._latest_snapshot()
        if upto is not None:
            snapshot = self.spark.read.parquet(self.snapshots).where(F.col("upto") == F.lit(upto)).drop("upto")
            versions = versions.where(F.col("batch") > F.lit(upto)).drop("batch").unionByName(snapshot)
        return versions.groupBy("order_id").agg(F.min("kept").alias("kept"))

    def compact(self) -> str | None:
        """Fold every batch written so far into a snapshot, so reads skip those batches.

        Returns the name of the last batch folded in.  Batches are named so that their
        names sort in arrival order.  Folded batches stay on disk; reads no longer scan them.
        """
        names = self.spark.read.parquet(self.versions).select("batch").distinct()
        upto = names.agg(F.max("batch").alias("b")).first()["b"]
        if upto is None:
            return None
        folded = self.kept_through(upto)
        folded.write.mode("overwrite").parquet(f"{self.snapshots}/upto={upto}")
        return upto

    def kept_through(self, upto: str) -> DataFrame:
        versions = self.spark.read.parquet(self.versions).where(F.col("batch") <= F.lit(upto))
        earlier = self._latest_snapshot()
        if earlier is not None and earlier <= upto:
            snapshot = self.spark.read.parquet(self.snapshots).where(F.col("upto") == F.lit(earlier)).drop("upto")
            versions = versions.where(F.col("batch") > F.lit(earlier)).drop("batch").unionByName(snapshot)
        return versions.groupBy("order_id").agg(F.min("kept").alias("kept"))

    def read(self) -> DataFrame:
        """The staged orders: one row per order id, as a full staging run over all rows seen would give."""
        return staged_from_kept(self.kept())

    def read_quarantine(self) -> DataFrame:
        return self.spark.read.parquet(self.quarantine).drop("batch")


def start_incremental_staging(raw_stream: DataFrame, table: IncrementalStagedOrders, checkpoint: str,
                              stream_name: str = "staging", available_now: bool = True) -> StreamingQuery:
    def process(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, f"{stream_name}-{batch_id:012d}")

    writer = raw_stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
