"""Table layouts of every layer, and the business constants shared by them."""

from pyspark.sql import types as T

# Columns of the raw feeds, in the order the sources declare them.
RAW_ORDER_COLUMNS = ["order_id", "customer_id", "sku", "quantity", "unit_price", "order_date", "channel"]
RAW_CUSTOMER_COLUMNS = ["customer_id", "name", "country", "segment", "created_at"]
RAW_PRODUCT_COLUMNS = ["sku", "category", "cost", "active"]

# Sales channels accepted by order intake.
KNOWN_CHANNELS = ["retail", "ecommerce", "wholesale", "export"]

# Values imputed for blank dimension attributes.
UNKNOWN_ATTRIBUTE = "Unknown"
UNCATEGORIZED = "Uncategorized"

MONEY = T.DecimalType(12, 2)
TOTAL_MONEY = T.DecimalType(38, 2)

INTAKE_FIELDS = ["order_id", "customer_id", "sku", "quantity", "unit_price", "order_date", "channel"]

INTAKE_STORE = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", MONEY),
    T.StructField("order_date", T.DateType()),
    T.StructField("channel", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

SUBMISSIONS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

LANDING_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# What warehouse refreshes record; event is started, written, published or failed.
REFRESH_LOG = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("event", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
])
