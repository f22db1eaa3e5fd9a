"""Mix sources to target weights by thresholds on a hash of the document id.

Each source has a budget of words.  Words are summed by source and hash digit; the running sum
finds the digit where the budget ends, and only that digit's documents are summed again by the
next digit.  A document is in the mix when its hash lies below its source's threshold, so no
document is sorted and a larger budget always contains the smaller one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bloomhouse.llm.storage import written

WORD = r"[^\x20\x09-\x0D]+"
#: The hash has LEVELS digits of DIGIT values each: about a billion cells for each source.
DIGIT, LEVELS = 1024, 3
MOST_REPEATS = 3


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Budgets of `sizes` (source_key, source_size): one row per source with `target` in words.

    Sources take the weights in turn, in the order of their keys, and share the total.  A source
    stops at three times its size, and the others share the excess by weight.  The common words per
    weight unit is then the largest value of (total less the caps before) / (weights from here on),
    with sources in the order in which they reach their caps.
    """
    every = Window.partitionBy(F.lit(0))
    turn = F.pmod(F.row_number().over(every.orderBy("source_key")) - 1, F.lit(len(weights)))
    cap = F.col("source_size") * float(MOST_REPEATS)
    by_cap = every.orderBy(F.col("cap") / F.col("weight"), "source_key")
    earlier = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    return (weighed.withColumn("cap", cap).withColumn("total", F.sum("source_size").over(every))
            .withColumn("unit", (F.col("total") - earlier) / left)
            .withColumn("target", F.least("cap", F.col("weight") * F.max("unit").over(every)))
            .select("source_key", "source_size", "target"))


def _digit(level: int) -> Column:
    return F.pmod(F.floor(F.col("hash") / DIGIT ** (LEVELS - 1 - level)), F.lit(DIGIT))


def _thresholds(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source: `repeats`, the times every document is taken, and `below`, the hash under which once more."""
    repeats = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    ends = targets.select("source_key", repeats.alias("repeats"), F.lit(0).cast("long").alias("below"),
                          (F.col("target") - repeats * F.col("source_size")).alias("budget"))
    for level in range(LEVELS):
        cells = docs.withColumn("digit", _digit(level))
        if level:
            held = ends.select(F.col("source_key").alias("k"), F.col("below").alias("prefix"))
            prefix = F.floor(F.col("hash") / DIGIT ** (LEVELS - level))
            cells = cells.join(held, (F.col("source_key") == F.col("k")) & (prefix == F.col("prefix")))
        sums = cells.groupBy("source_key", "digit").agg(F.sum("size").alias("words"))
        upto = F.sum("words").over(Window.partitionBy("source_key").orderBy("digit"))
        found = ends.join(sums.withColumn("upto", upto), "source_key", "left")
        # The last digit goes in or stays out, whichever leaves the sum nearer to the budget.
        fits = F.col("upto") - (F.col("words") / 2 if level == LEVELS - 1 else F.lit(0)) <= F.col("budget")
        taken = F.coalesce(F.max(F.when(fits, F.col("upto"))), F.lit(0))
        following = F.coalesce(F.max(F.when(fits, F.col("digit"))) + 1, F.lit(0))
        # A refined digit must be one that holds words: the first that no longer fits.
        edge = F.coalesce(F.min(F.when(~fits, F.col("digit"))), following) if level < LEVELS - 1 else following
        ends = found.groupBy("source_key", "repeats", "below", "budget").agg(taken.alias("t"), edge.alias("e")).select(
            "source_key", "repeats", (F.col("below") * DIGIT + F.col("e")).alias("below"),
            (F.col("budget") - F.col("t")).alias("budget"))
    return ends.select("source_key", "repeats", "below")


def _keyed(docs: DataFrame, seed: int) -> DataFrame:
    key = F.when(F.col("source").isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), F.col("source")))
    return docs.withColumns({"source_key": key, "hash": F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(DIGIT ** LEVELS))})


def _planned(docs: DataFrame, weights: tuple[int, ...], seed: int) -> tuple[DataFrame, DataFrame]:
    """doc_id, source_key, hash and size of the documents, and for each source its size, target and thresholds."""
    sized = written(_keyed(docs, seed).select("doc_id", "source_key", "hash", word_count(F.col("text")).alias("size")), "mix")
    targets = source_targets(sized.groupBy("source_key").agg(F.sum("size").alias("source_size")), weights)
    return sized, written(targets.join(_thresholds(sized, targets), "source_key"), "mix-plan")


def _copies() -> Column:
    once_more = F.when(F.col("hash") < F.col("below"), 1).otherwise(0)
    # A source that gets all it may has no budget left, but empty documents would still fit.
    return F.least(F.lit(MOST_REPEATS), F.col("repeats") + once_more).cast("int")


def mixed(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), seed: int = 0) -> DataFrame:
    """How often the mix takes each document of `docs` (doc_id, text, source).

    Returns doc_id, size (words), source_size, target (words of its source), copies (0 to 3) and taken
    (copies * size).  NULL text has size 0; a NULL source is a source of its own, after the others.
    A source misses its target by half a document at most, the one at the threshold; documents that
    share a doc_id share its hash and go in together.  No documents give no rows.
    """
    sized, plan = _planned(docs, weights, seed)
    return sized.join(plan, "source_key").withColumn("copies", _copies()).select(
        "doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mixture(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), seed: int = 0) -> DataFrame:
    """The mix itself: the rows of `docs`, each as often as `mixed` takes it.  Texts are not shuffled by document."""
    plan = _planned(docs, weights, seed)[1].select("source_key", "repeats", "below")
    taken = _keyed(docs, seed).join(plan, "source_key").withColumn("copy", F.explode(F.array_repeat(F.lit(1), _copies())))
    return taken.select(*docs.columns)
