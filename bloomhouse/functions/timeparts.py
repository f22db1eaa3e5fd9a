"""Time-zone independent parts of timestamps.

Timestamps are instants; these expressions read them in UTC whatever the
session time zone is, using integer arithmetic on epoch microseconds.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_iso_timestamp(ts: Column) -> Column:
    """The timestamp as text YYYY-MM-DDTHH:MM:SS.ffffffZ in UTC."""
    micros = F.unix_micros(ts)
    of_day = F.pmod(micros, F.lit(MICROS_PER_DAY))
    return F.format_string(
        "%sT%02d:%02d:%02d.%06dZ",
        utc_day(ts).cast("string"),
        (of_day / F.lit(3_600_000_000)).cast("long"),
        ((of_day / F.lit(60_000_000)).cast("long") % 60),
        ((of_day / F.lit(1_000_000)).cast("long") % 60),
        of_day % 1_000_000,
    )
