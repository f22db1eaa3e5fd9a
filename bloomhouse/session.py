"""Session settings the jobs are designed for.

The jobs leave join strategies to adaptive query execution: dimensions are
broadcast when their measured size allows, skewed join partitions (a reseller
with a tenth of all orders) are split, and small shuffle partitions are merged.
These settings are Spark's defaults in recent versions; `apply_recommended`
sets them explicitly on a session whose configuration may differ.
"""

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
}


def apply_recommended(spark: SparkSession) -> None:
    """Set the adaptive-execution settings the jobs rely on."""
    for key, value in RECOMMENDED.items():
        spark.conf.set(key, value)
