"""Gapless row numbers without gathering a table, or a large group of it, in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024


def numbered(rows: DataFrame, key: Sequence[str], ties: Sequence[str] = (), within: Sequence[str] = (),
             name: str = "row_number", buckets: int = BUCKETS) -> DataFrame:
    """`rows` with a long column `name`: 0, 1, 2, ... within each group of equal `within` values.

    Rows are spread over hash buckets of `key`, numbered inside their bucket in the order of `key`
    and `ties`, and moved on by the rows of the buckets before it.  A group of any size is thus
    numbered by many tasks.  The numbers depend only on the rows, not on how they are partitioned.
    Rows equal in `key` and `ties` may swap numbers.  `rows` is read twice; the first pass needs
    only `key` and `within`.  Columns named `_bucket` and `_first` are replaced.
    """
    placed = rows.withColumn("_bucket", F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int"))
    groups = [*within, "_bucket"]
    before = (Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0))).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = placed.groupBy(*groups).agg(F.count(F.lit(1)).alias("_rows")).select(
        *[F.col(c).alias(f"_at_{c}") for c in groups],
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"))
    order = Window.partitionBy(*groups).orderBy(*key, *ties)
    same = [F.col(c).eqNullSafe(F.col(f"_at_{c}")) for c in within]
    ranked = placed.drop("_first").withColumn("_rank", F.row_number().over(order))
    joined = ranked.join(firsts, [F.col("_bucket") == F.col("_at__bucket"), *same])
    return joined.withColumn(name, F.col("_first") + F.col("_rank") - 1).drop(
        "_bucket", "_first", "_rank", *[f"_at_{c}" for c in groups])
