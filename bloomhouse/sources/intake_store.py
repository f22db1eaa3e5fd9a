"""The append-only order-intake store.

The store is a read-only base table (the orders stored before this service took
over, possibly absent) plus two folders written by intake runs: `rows`, the
appended orders, and `retracted`, appended orders withdrawn later because a
submission with a smaller seq for the same order id arrived afterwards.  Each
run writes one Parquet partition `batch=<name>` in each folder and overwrites
only its own partitions, so writing the same batch twice (a retried or replayed
micro-batch) leaves one copy.  Reads can leave out one batch, which lets a
replayed batch check its ids against everything except itself.

Only one writer may append to a store at a time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bloomhouse.schemas import INTAKE_STORE
from bloomhouse.sources.batches import Batches

EMPTY_BATCH = "_empty"
STORE_COLUMNS = [f.name for f in INTAKE_STORE.fields]
STORED = T.StructType(INTAKE_STORE.fields + [T.StructField("seq", T.LongType())])
BATCHED = T.StructType(STORED.fields + [T.StructField("batch", T.StringType())])


class IntakeStore:
    def __init__(self, spark: SparkSession, folder: str, base: DataFrame | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.rows_folder = f"{self.folder}/rows"
        self.retracted_folder = f"{self.folder}/retracted"
        self.base = base
        self.rows, self.retracted = Batches(spark, self.rows_folder, STORED), Batches(spark, self.retracted_folder, STORED)
        for path in (self.rows_folder, self.retracted_folder):
            self.spark.createDataFrame([], STORED).write.mode("ignore").parquet(f"{path}/batch={EMPTY_BATCH}")

    def _written(self, path: str) -> DataFrame:
        return self.spark.read.schema(BATCHED).parquet(path).where(F.col("batch") != F.lit(EMPTY_BATCH))

    def appended(self, exclude: str | None = None) -> DataFrame:
        """Orders appended by intake runs and not retracted, with their seq and `batch` name."""
        return self.rows.read(exclude).join(self.retracted.read(exclude).select("seq"), "seq", "left_anti")

    def compact(self) -> bool:
        """Fold the small files of finished batches together, so that reading the store opens few of them.

        Neither rows nor retractions are changed, so the store reads the same at any time before, while and after.
        """
        return any([self.rows.fold(), self.retracted.fold()])

    def movements(self, batches: list[str]) -> DataFrame:
        """The rows that `batches` appended (sign 1) and retracted (sign -1), with their `batch` name."""
        added = self._written(self.rows_folder).withColumn("sign", F.lit(1))
        removed = self._written(self.retracted_folder).withColumn("sign", F.lit(-1))
        return added.unionByName(removed).where(F.col("batch").isin(batches))

    def base_ids(self) -> DataFrame:
        """The order ids of the base table."""
        if self.base is None:
            return self.spark.createDataFrame([], "order_id string")
        return self.base.select("order_id")

    def read(self, exclude: str | None = None) -> DataFrame:
        """All stored rows: the base table and every appended batch except `exclude`."""
        rows = self.appended(exclude).select(*STORE_COLUMNS)
        if self.base is not None:
            rows = self.base.select(*STORE_COLUMNS).unionByName(rows)
        return rows

    def append(self, rows: DataFrame, batch: str) -> None:
        """Store `rows` (store columns and seq) as batch `batch`, replacing an earlier write of it."""
        self.rows.write(rows.select(*STORED.fieldNames()), batch)

    def retract(self, rows: DataFrame, batch: str) -> None:
        """Withdraw appended `rows` (store columns and seq), recorded as batch `batch`."""
        self.retracted.write(rows.select(*STORED.fieldNames()), batch)
