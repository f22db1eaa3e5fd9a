"""Parsing of raw text into typed values.

Raw feeds carry every value as text.  Each parser first checks the shape of the
text with a regular expression and only then casts, so the result is the same
whether or not the session runs in ANSI mode, and a value that does not parse
yields NULL instead of failing the job.  Patterns end with \\z, which, unlike $, does not
allow a line break after the value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer, optionally signed, optionally surrounded by ASCII spaces.
INT_TEXT = r"^ *[+-]?[0-9]+ *\z"
# An integer text whose value is zero or negative.
NON_POSITIVE_INT_TEXT = r"^ *(-[0-9]+|[+]?0+) *\z"
# A plain decimal number: optional sign, digits, optional fraction; no spaces or exponent.
PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
# A finite decimal number as submitted through intake: spaces around it and an exponent are allowed.
INTAKE_DECIMAL = r"^ *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)? *\z"
# A negative number: a minus sign and at least one non-zero digit before any exponent.
NEGATIVE_DECIMAL = r"^ *-[0-9.]*[1-9]"
# The date shape accepted by the order filter: starts with YYYY-MM-DD, month 01-12, day 01-31.
DATE_SHAPE = r"^[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])"
# A whole ISO date, optionally followed by ' ' or 'T' and a time of day hh:mm:ss.
ISO_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"
# An intake date: exactly year-month-day with a 4-digit year and 1-2 digit month and day.
INTAKE_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# Unicode white space, as stripped from intake fields before the required-field test.
UNICODE_SPACE = (
    r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
BLANK_TEXT = r"^" + UNICODE_SPACE + r"*\z"


def parse_int_text(text: Column) -> Column:
    """Integer value of `text`, or NULL unless it is an integer within int range."""
    return F.when(text.rlike(INT_TEXT), F.trim(text).try_cast("int"))


def is_non_positive_int_text(text: Column) -> Column:
    """True when `text` is an integer (of any size) that is zero or negative."""
    return F.coalesce(text.rlike(NON_POSITIVE_INT_TEXT), F.lit(False))


def parse_money(text: Column) -> Column:
    """Plain decimal text rounded half away from zero to decimal(12,2); NULL if not plain or too large."""
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("decimal(12,2)"))


def parse_intake_price(text: Column) -> Column:
    """Submitted price rounded half away from zero to decimal(12,2); NULL if not a finite number that fits."""
    return F.when(text.rlike(INTAKE_DECIMAL), F.trim(text).try_cast("decimal(12,2)"))


def is_negative_number(text: Column) -> Column:
    """True when the number written in `text` is below zero before any rounding."""
    return F.coalesce(text.rlike(NEGATIVE_DECIMAL), F.lit(False))


def is_date_shaped(text: Column) -> Column:
    """The order filter's shape test: text starts with a plausible YYYY-MM-DD."""
    return F.coalesce(text.rlike(DATE_SHAPE), F.lit(False))


def parse_iso_date(text: Column) -> Column:
    """Date of a real ISO date, optionally with ' ' or 'T' and hh:mm:ss after it; else NULL."""
    return F.when(text.rlike(ISO_DATE_TIME), F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def parse_intake_date(text: Column) -> Column:
    """Date of exactly yyyy-m-d (1-2 digit month and day) when it is a real date; else NULL."""
    return F.when(text.rlike(INTAKE_DATE), F.try_to_date(text, "yyyy-M-d"))


def is_blank(text: Column) -> Column:
    """True for NULL or text made only of Unicode white space."""
    return text.isNull() | text.rlike(BLANK_TEXT)


def normalize_channel(text: Column) -> Column:
    """ASCII spaces trimmed from both ends, then lower-cased; tabs and no-break spaces stay."""
    return F.lower(F.trim(text))


def strip_spaces_or_default(text: Column, default: str) -> Column:
    """ASCII spaces trimmed from both ends; '' or NULL becomes `default`."""
    return F.coalesce(F.nullif(F.trim(text), F.lit("")), F.lit(default))


def parse_active_flag(text: Column) -> Column:
    """True exactly when the text, trimmed of ASCII spaces, is 'true' in any case."""
    return F.coalesce(F.lower(F.trim(text)) == F.lit("true"), F.lit(False))
