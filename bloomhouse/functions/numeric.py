"""Exact decimal aggregation and rounding.

Money never passes through floating point.  Ratios are computed on integer
cents so that rounding half away from zero is exact however large the sums
grow (a plain decimal division would first round the quotient to a few
places and could then round a second time).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL = "decimal(38,2)"
LINE = "decimal(14,2)"
WHOLE = "decimal(38,0)"


def exact_sum(col: Column | str) -> Column:
    """Exact sum of a decimal column, as decimal(38,2)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast(TOTAL)


def line_amount(amount: Column, name: str, order_id: Column | str) -> Column:
    """`amount` as decimal(14,2).  One that does not fit fails the job and names the order, in ANSI mode or not."""
    fitting = amount.try_cast(LINE)
    order = F.col(order_id) if isinstance(order_id, str) else order_id
    error = F.raise_error(F.concat(F.lit(f"{name} of order "), F.coalesce(order, F.lit("NULL")), F.lit(" is too large")))
    return F.when(amount.isNotNull() & fitting.isNull(), error.cast(LINE)).otherwise(fitting)


def half_up_ratio(numerator: Column, denominator: Column, factor: int = 1, result_type: str = TOTAL) -> Column:
    """`factor` x numerator / denominator, rounded half away from zero to 2 places.

    Both operands are decimals with at most two places, or integers.  The
    result is NULL when the denominator is zero or NULL.
    """
    n = (numerator.cast(TOTAL) * F.lit(100)).cast(WHOLE)
    d = F.nullif((denominator.cast(TOTAL) * F.lit(100)).cast(WHOLE), F.lit(0).cast(WHOLE))
    top = (F.abs(n) * F.lit(200 * factor) + F.abs(d)).cast(WHOLE)
    bottom = (F.abs(d) * F.lit(2)).cast(WHOLE)
    quotient = ((top - top % bottom) / bottom).cast(WHOLE)
    signed = F.when((n < 0) != (d < 0), -quotient).otherwise(quotient)
    return (signed / F.lit(100)).cast(result_type)
