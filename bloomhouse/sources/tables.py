"""Reading stored tables.

Tables are Parquet datasets named `<name>.parquet` under a folder.  Callers
select only the columns they need, so Spark prunes the scan to those columns
and pushes filters down to the Parquet reader.
"""

from pyspark.sql import DataFrame, SparkSession

from bloomhouse.schemas import RAW_CUSTOMER_COLUMNS, RAW_ORDER_COLUMNS, RAW_PRODUCT_COLUMNS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table `name` from `folder`, keeping only `columns` when given."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def raw_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The raw orders feed: seven text columns, one row per order version."""
    return read_table(spark, folder, "raw_orders", RAW_ORDER_COLUMNS)


def raw_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The raw customers feed: five text columns."""
    return read_table(spark, folder, "raw_customers", RAW_CUSTOMER_COLUMNS)


def raw_products(spark: SparkSession, folder: str) -> DataFrame:
    """The raw product catalog feed: four text columns."""
    return read_table(spark, folder, "raw_products", RAW_PRODUCT_COLUMNS)


def intake_store(spark: SparkSession, folder: str) -> DataFrame:
    """The order-intake store."""
    return read_table(spark, folder, "intake_orders")


def order_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """The intake message feed: seq, received_at and the JSON payload."""
    return read_table(spark, folder, "order_submissions", ["seq", "received_at", "payload"])


def landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed CSV files, one row per text line."""
    return read_table(spark, folder, "landing_lines", ["file_name", "line_no", "line"])
