from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bloomhouse.functions.numeric import half_up_ratio

cents = st.integers(min_value=-(10 ** 16), max_value=10 ** 16)


def _exact(n: Decimal, d: Decimal, factor: int) -> Decimal:
    from fractions import Fraction

    q = Fraction(int(n * 100), int(d * 100)) * factor * 100
    sign = -1 if q < 0 else 1
    q = abs(q)
    whole = q.numerator // q.denominator
    if (q - whole) * 2 >= 1:
        whole += 1
    return Decimal(sign * whole) / 100


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(cents, cents), min_size=1, max_size=20), st.sampled_from([1, 100]))
def test_half_up_ratio_is_exact(spark, pairs, factor):
    rows = [(Decimal(a) / 100, Decimal(b) / 100) for a, b in pairs]
    df = spark.createDataFrame(rows, "n decimal(38,2), d decimal(38,2)")
    got = [r[0] for r in df.select(half_up_ratio(F.col("n"), F.col("d"), factor)).collect()]
    want = [None if d == 0 else _exact(n, d, factor) for n, d in rows]
    assert got == want


def test_known_rounding_cases(spark):
    df = spark.createDataFrame(
        [(Decimal("2.01"), 2, Decimal("12344999999.99"), Decimal("100000000000.00"))],
        "rev decimal(38,2), n bigint, part decimal(38,2), total decimal(38,2)")
    row = df.select(half_up_ratio(F.col("rev"), F.col("n")), half_up_ratio(F.col("part"), F.col("total"), 100)).first()
    assert row[0] == Decimal("1.01") and row[1] == Decimal("12.34")
