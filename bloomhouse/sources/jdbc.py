"""Bulk transfer of tables to and from a relational database over JDBC.

Writes go in batches of `batch_size` rows from every partition in parallel.
Reads split the table into `partitions` ranges of a numeric, date or timestamp
column so that each executor fetches one range; the bounds only shape the
ranges and never filter rows.  The JDBC driver of the target database must be
on the Spark classpath.
"""

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 10_000, mode: str = "overwrite") -> None:
    """Write `df` to `table`, replacing it by default."""
    (df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
     .options(**(properties or {})).mode(mode).save())


def read_table(spark: SparkSession, url: str, table: str, partition_column: str, lower: str | int,
               upper: str | int, partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read `table` in `partitions` parallel ranges of `partition_column`."""
    return (spark.read.format("jdbc").option("url", url).option("dbtable", table)
            .option("partitionColumn", partition_column).option("lowerBound", str(lower))
            .option("upperBound", str(upper)).option("numPartitions", partitions)
            .options(**(properties or {})).load())
