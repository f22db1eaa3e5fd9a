"""Reproducible shuffle into shards: a Feistel permutation of global row numbers.

The permutation is a formula, so a row's shard and slot follow from its number alone and no
shuffled order is stored.  It is built from hash rounds over two digits of the number.  The
digits span slightly more values than there are rows; a number that lands outside walks on
along its cycle until it falls inside, which keeps the map one-to-one.
"""

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bloomhouse.llm.numbering import numbered

ROUNDS = 6


def _divided(number: Column, by: int) -> Column:
    return F.call_function("div", number, F.lit(by).cast("long"))


def permuted(number: Column, size: int, seed: int = 0) -> Column:
    """Where `number` (0 to size - 1) stands after the shuffle; one-to-one on those values."""
    if size < 2:
        return number
    high = isqrt(size - 1) + 1
    low = -(-size // high)

    def once(x: Column) -> Column:
        a, b = _divided(x, low), F.pmod(x, F.lit(low))
        for i in range(ROUNDS):
            key = F.lit(seed * ROUNDS + i)
            if i % 2:
                b = F.pmod(b + F.pmod(F.xxhash64(key, a), F.lit(low)), F.lit(low))
            else:
                a = F.pmod(a + F.pmod(F.xxhash64(key, b), F.lit(high)), F.lit(high))
        return a * F.lit(low).cast("long") + b

    first, outside = once(number), high * low - size
    if not outside:
        return first
    # A cycle meets each outside value once at most, so `outside` further steps always suffice.
    steps = F.sequence(F.lit(1), F.lit(outside))
    walked = F.aggregate(steps, first, lambda at, _: F.when(at < size, at).otherwise(once(at)))
    return F.when(first < size, first).otherwise(walked)


def sharded(rows: DataFrame, key: Sequence[str], shards: int, ties: Sequence[str] = (), seed: int = 0) -> DataFrame:
    """`rows` with `shard` (int, 0 to shards - 1) and `slot` (long, gapless from 0 in each shard).

    Shards differ by one row at most.  `key` should identify a row and `ties` order those that share
    a key; the same rows always get the same places, however they are partitioned.  NULL keys are
    keys like any other.  No rows give no rows.  Existing columns of those two names are replaced.
    """
    size = rows.count()
    placed = numbered(rows.drop("shard", "slot"), key, ties, name="_number").withColumn(
        "_place", permuted(F.col("_number"), size, seed))
    return placed.withColumns({"shard": F.pmod(F.col("_place"), F.lit(shards)).cast("int"),
                               "slot": _divided(F.col("_place"), shards)}).drop("_number", "_place")


def write_shards(rows: DataFrame, path: str) -> None:
    """Write the result of `sharded` as one folder per shard, rows in slot order within each file."""
    rows.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
