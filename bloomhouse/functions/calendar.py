"""Calendar attributes of a date.

The calendar is a pure function of the date, so reports derive these parts
directly on the fact rows instead of joining the calendar table: the result is
identical and no join or broadcast is needed at any scale.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_columns(date: Column) -> dict[str, Column]:
    """Year, quarter, month, full month name, ISO week, day of month and full weekday name.

    The ISO week is paired with the calendar year, so 2024-12-30 is year 2024, week 1.
    """
    return {
        "year": F.year(date).cast("smallint"),
        "quarter": F.quarter(date).cast("smallint"),
        "month": F.month(date).cast("smallint"),
        "month_name": F.date_format(date, "MMMM"),
        "week": F.weekofyear(date).cast("smallint"),
        "day": F.dayofmonth(date).cast("smallint"),
        "weekday": F.date_format(date, "EEEE"),
    }
