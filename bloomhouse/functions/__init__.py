"""Column expressions: text parsing, exact money arithmetic, calendar and time parts.

Every function returns a `Column` built from Spark built-ins, so it stays inside
whole-stage code generation and never calls back into Python.
"""

from bloomhouse.functions.calendar import calendar_columns
from bloomhouse.functions.numeric import exact_sum, half_up_ratio
from bloomhouse.functions.parsing import (
    is_blank,
    is_date_shaped,
    is_non_positive_int_text,
    normalize_channel,
    parse_active_flag,
    parse_intake_date,
    parse_intake_price,
    parse_int_text,
    parse_iso_date,
    parse_money,
    strip_spaces_or_default,
)
from bloomhouse.functions.timeparts import utc_day, utc_iso_timestamp

__all__ = [
    "calendar_columns",
    "exact_sum",
    "half_up_ratio",
    "is_blank",
    "is_date_shaped",
    "is_non_positive_int_text",
    "normalize_channel",
    "parse_active_flag",
    "parse_intake_date",
    "parse_intake_price",
    "parse_int_text",
    "parse_iso_date",
    "parse_money",
    "strip_spaces_or_default",
    "utc_day",
    "utc_iso_timestamp",
]
