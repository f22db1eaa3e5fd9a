"""Continuous loading of landed orders CSV files into the raw orders table.

Lines of a file may arrive in several micro-batches, and its header may come
after some of its data lines.  Each micro-batch records the headers it brings,
binds every data line whose header is known (its own lines and the lines left
waiting by the previous micro-batch), appends them to the raw table, and leaves
the rest waiting for the next micro-batch.  Every write goes to a partition
named after the micro-batch, so a replay rewrites the same rows and each line
is loaded exactly once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from bloomhouse.schemas import LANDING_LINES, RAW_ORDER_COLUMNS
from bloomhouse.sources.landing import bind_lines, file_headers

PREFIX = "orders_"
HEADERS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("batch", T.LongType()),
])


class LandingLoader:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.headers = f"{self.folder}/headers"
        self.waiting = f"{self.folder}/waiting"
        self.raw = f"{self.folder}/raw_orders"

    def _waiting_after(self, batch_id: int) -> DataFrame:
        path = f"{self.waiting}/batch={batch_id:012d}"
        try:
            return self.spark.read.schema(LANDING_LINES).parquet(path)
        except AnalysisException:
            return self.spark.createDataFrame([], LANDING_LINES)

    def load(self, lines: DataFrame, batch_id: int) -> None:
        name = f"{batch_id:012d}"
        scoped = lines.select("file_name", "line_no", "line").where(F.col("file_name").startswith(PREFIX))
        file_headers(scoped, PREFIX, RAW_ORDER_COLUMNS).write.mode("overwrite").parquet(
            f"{self.headers}/batch={name}")
        pending = scoped.where((F.col("line_no") > 1) & (F.col("line") != "")).unionByName(
            self._waiting_after(batch_id - 1))
        # Only the headers of files that have lines in this micro-batch are needed.
        known = (self.spark.read.schema(HEADERS).parquet(self.headers).where(F.col("batch") <= batch_id)
                 .dropDuplicates(["file_name"]).drop("batch").join(pending.select("file_name"), "file_name", "left_semi"))
        bind_lines(pending, known, RAW_ORDER_COLUMNS).write.mode("overwrite").parquet(f"{self.raw}/batch={name}")
        pending.join(known.select("file_name"), "file_name", "left_anti").write.mode("overwrite").parquet(
            f"{self.waiting}/batch={name}")

    def read(self) -> DataFrame:
        """The raw orders loaded so far: file_name, line_no and the seven text columns.

        A line that was delivered in several micro-batches is one row.
        """
        values = F.struct(*RAW_ORDER_COLUMNS)
        return self.spark.read.parquet(self.raw).groupBy("file_name", "line_no").agg(F.min(values).alias("row")).select(
            "file_name", "line_no", "row.*")


def start_landing_load(lines_stream: DataFrame, loader: LandingLoader, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    writer = lines_stream.writeStream.foreachBatch(lambda df, i: loader.load(df, i)).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
