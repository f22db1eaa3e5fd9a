"""Intermediate tables, kept in the shared folder so that a lost executor recomputes nothing before them."""

from pyspark.sql import DataFrame, SparkSession

from bloomhouse.workspace import new_run_folder


def written(rows: DataFrame, purpose: str) -> DataFrame:
    """`rows` written once as Parquet under the shared checkpoint folder and read back.

    Cuts the lineage; later passes read only the columns they need.
    """
    spark = rows.sparkSession
    folder = new_run_folder(spark, f"llm-{purpose}")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def use_small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Let the session hand texts to Python at most `rows` at a time.

    Spark's default of 10,000 suits short rows.  Documents of a few kilobytes make batches of tens of megabytes,
    which every task holds several times, in the executor's own memory and in Python.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    now = int(spark.conf.get(name))
    spark.conf.set(name, str(min(now, rows) if now > 0 else rows))
