"""Small hand-made inputs covering the cleaning, typing, dedup and join rules."""

from pyspark.sql import DataFrame, SparkSession

from bloomhouse.schemas import RAW_CUSTOMER_COLUMNS, RAW_ORDER_COLUMNS, RAW_PRODUCT_COLUMNS

CUSTOMERS = [
    ("U1", "Inés Peña", "Peru", "Retail", "2023-01-10"),
    ("U2", "Inés Peña", "", "Wholesale", "2023-02-11"),
    ("U3", "Omar Díaz", " Chile ", "", "2023-03-12"),
    ("U4", "Noa Ruiz", "NA", "Corporate", "2023-04-13"),
]

PRODUCTS = [
    ("K1", "Premium", "4.00", "True"),
    ("K2", "", "-1.50", " TRUE "),
    ("K3", "Standard", "10.5", "False"),
    ("K4", "Sample", "2.00", "yes"),
]

ORDERS = [
    ("R1", "U1", "K1", "2", "10.00", "2024-12-29", "retail"),
    ("R1", "U1", "K1", "3", "10.00", "2024-12-30", " Retail "),
    ("R2", "U2", "K2", "4", "1.005", "2025-01-01 08:30:00", "ECOMMERCE"),
    ("R3", "U3", "K3", "1", "8.00", "2025-01-02", "export"),
    ("R3", "U3", "K3", "1", "", "2025-01-09", "export"),
    ("R4", "U1", "K1", "0", "5.00", "2025-01-03", "retail"),
    ("R5", "U1", "K1", "-2", "5.00", "2025-01-03", "retail"),
    ("R6", "U2", "K1", "1", "5.00", "2025-13-40", "retail"),
    ("R7", "U9", "K1", "1", "5.00", "2025-01-06", "retail"),
    ("R8", "U1", "K9", "1", "5.00", "2025-01-03", "retail"),
    ("R9", "U2", "K4", "5", "0.00", "2025-01-04", "phone"),
    ("R10", "U3", "K1", "1", "-2.00", "2025-01-04", "retail"),
]


def text_frame(spark: SparkSession, rows, columns) -> DataFrame:
    schema = ", ".join(f"{c} string" for c in columns)
    return spark.createDataFrame(rows, schema)


def raw_feeds(spark: SparkSession, orders=None, customers=None, products=None):
    return (
        text_frame(spark, ORDERS if orders is None else orders, RAW_ORDER_COLUMNS),
        text_frame(spark, CUSTOMERS if customers is None else customers, RAW_CUSTOMER_COLUMNS),
        text_frame(spark, PRODUCTS if products is None else products, RAW_PRODUCT_COLUMNS),
    )
