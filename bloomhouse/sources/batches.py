"""Tables that grow by small batches and are folded together from time to time.

Every batch writes a folder of its own, `batch=<name>`, so writing it again replaces just its rows.  Names are a
stream's name and a number, as `intake-000000000012`, and rise within a stream.  Folding merges finished batches
into one folder.  A step then names that folder and the last batch of each stream in it, so readers see either the
batches or the folded table, and a fold that stops midway changes nothing.  The files of folded batches stay, but
are no longer listed or read.

Rows can lie in hash buckets.  A lookup of some keys then reads only the buckets that these fall into.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bloomhouse.sources.steps import Steps

BUCKETS = 64


def bucket_of(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


class Batches:
    """`schema` is that of the rows without `batch`; with `key`, they lie in buckets of that expression."""

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType, key: Column | None = None):
        self.spark, self.folder, self.key = spark, folder, key
        bucket = [T.StructField("bucket", T.IntegerType())] if key is not None else []
        self.schema = T.StructType([*schema.fields, T.StructField("batch", T.StringType()), *bucket])
        self.steps = Steps(spark, f"{folder}_folded/steps")

    def write(self, rows: DataFrame, name: str) -> None:
        """Write batch `name`, in place of an earlier attempt."""
        target = f"{self.folder}/batch={name}"
        if self.key is None:
            rows.write.mode("overwrite").parquet(target)
        else:
            rows.withColumn("bucket", bucket_of(self.key)).repartition("bucket").write.mode("overwrite").partitionBy(
                "bucket").parquet(target)

    def unfolded(self) -> list[str]:
        """The names of the batches that are not folded yet."""
        latest = self.steps.latest()
        upto = latest["upto"] if latest else {}
        names = sorted(name.removeprefix("batch=") for name in self.steps.names_in(self.folder) if name.startswith("batch="))
        return [name for name in names if name[0] != "_" and name > upto.get(name.rpartition("-")[0], "")]

    def has_others(self, name: str) -> bool:
        """Whether any batch but `name` was written."""
        return self.steps.last() is not None or any(other != name for other in self.unfolded())

    def _of(self, names: list[str]) -> DataFrame:
        if not names:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("basePath", self.folder).parquet(
            *[f"{self.folder}/batch={name}" for name in names])

    def read(self, exclude: str | None = None, buckets: list[int] | None = None) -> DataFrame:
        """All rows with their `batch`, but for those of `exclude`; with `buckets`, only the rows in these."""
        latest = self.steps.latest()
        rows = self._of([name for name in self.unfolded() if name != exclude])
        if latest:
            rows = rows.unionByName(self.spark.read.schema(self.schema).parquet(latest["folder"]))
        return rows if buckets is None else rows.where(F.col("bucket").isin(buckets))

    def fold(self, merge: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> bool:
        """Fold all finished batches into one folder, passing their rows through `merge`; tells whether there were any.

        The last batch of each stream is left out: a restarted stream may write it again.
        """
        names = self.unfolded()
        last = {name.rpartition("-")[0]: name for name in names}
        names = [name for name in names if name not in last.values()]
        if not names:
            return False
        latest = self.steps.latest()
        rows, target = self._of(names), f"{self.folder}_folded/{uuid.uuid4().hex}"
        if latest:
            rows = rows.unionByName(self.spark.read.schema(self.schema).parquet(latest["folder"]))
        merged = merge(rows)
        if self.key is None:
            merged.hint("rebalance").write.parquet(target)  # files of the size Spark aims at
        else:
            merged.repartition("bucket").write.partitionBy("bucket").parquet(target)
        upto = (latest["upto"] if latest else {}) | {name.rpartition("-")[0]: name for name in names}
        self.steps.take(int(latest["step"]) + 1 if latest else 0, {"folder": target, "upto": upto})
        return True
