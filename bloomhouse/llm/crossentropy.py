"""Score documents by how much more they look like target texts than like the corpus as a whole.

Two word-pair models, one of the target texts and one of all documents, share one vocabulary.  A document's
score is the mean over its words of the target model's loss less the other's: the lower, the closer to the
target.  The models keep every word and every pair of both, in tables that grow with the corpus.

A word's loss given the word before it is its loss alone plus a change for the pair.  A document's loss is
thus a sum of values that are each found by one key, of a word or of a pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bloomhouse.llm.storage import written
from bloomhouse.llm.text import slices, word_hashes

#: Share of a word's probability that comes from the word before it, where the pair is known.
PAIR_SHARE = 0.6
#: The most frequent words and pairs are looked up inside tasks, at most so many; all others are joined.
LOOKED_UP = 500_000
#: Losses are kept as whole millionths, so that sums don't depend on their order.
UNIT = 1_000_000
_HELD = 1 << 21


def _words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """As `word_hashes`, with the hash of the word before each word; 0 before the first word of a text."""
    for first, hashes, ends in word_hashes(texts):
        before = np.append(np.uint64(0), hashes[:-1])[:hashes.size]
        before[ends[:-1][np.diff(ends) > 0]] = 0
        yield first, before, hashes, ends


def _pair_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return ((before << np.uint64(17)) | (before >> np.uint64(47))) ^ words


def _pair_key() -> Column:
    """`_pair_keys` of the columns before and word."""
    turned = F.shiftleft("before", 17).bitwiseOR(F.shiftrightunsigned("before", 47))
    return turned.bitwiseXOR(F.col("word"))


def _counted(texts: DataFrame) -> DataFrame:
    """before, word, n: how often each word follows each other one.  Tasks add up what they read before the shuffle."""

    def summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        before, words = (np.concatenate(x) for x in zip(*parts, strict=True))
        _, at, counts = np.unique(_pair_keys(before, words), return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(before[at].view(np.int64)), pa.array(words[at].view(np.int64)), pa.array(counts)],
            ["before", "word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in slices(batches):
            for _, before, words, _ in _words(batch.column(0)):
                parts.append((before, words))
                held += words.size
                if held >= _HELD:
                    yield summed(parts)
                    parts, held = [], 0
        if held:
            yield summed(parts)

    return texts.select("text").mapInArrow(count, "before long, word long, n long")


@dataclass
class Lookup:
    keys: np.ndarray  # of the most frequent words and pairs, ascending
    values: np.ndarray  # corpus, target and words of each

    def places(self, wanted: np.ndarray) -> np.ndarray:
        """Where each key stands; -1 for those that are not there."""
        if not self.keys.size:
            return np.full(wanted.size, -1)
        at = np.minimum(np.searchsorted(self.keys, wanted), self.keys.size - 1)
        return np.where(self.keys[at] == wanted, at, -1)


@dataclass
class Models:
    frequent: Lookup
    others: DataFrame  # key, corpus and target (losses in millionths), words (1 for a word, 0 for a pair)
    unseen: tuple[int, int]  # losses of a word that neither the corpus nor the target has


def _millionths(chance: Column) -> Column:
    return F.round(-F.log(chance) * UNIT).cast("int")


def fit(corpus: DataFrame, target: DataFrame) -> Models:
    """Count all words and pairs in all texts of `corpus` and `target` (both: text)."""
    none = F.lit(0).cast("long")
    both = _counted(corpus).withColumn("m", none).unionAll(
        _counted(target).select("before", "word", none.alias("n"), F.col("n").alias("m")))
    sums = F.sum("n").alias("n"), F.sum("m").alias("m")
    pairs = written(both.groupBy("before", "word").agg(*sums), "pairs")
    words = written(pairs.groupBy("word").agg(*sums), "words")
    n, m, different, own = (x or 0 for x in words.agg(
        F.sum("n"), F.sum("m"), F.count(F.lit(1)), F.count_if(F.col("m") > 0)).first())
    # One more of every word, and one word never seen.  The target texts are few: as many more words as they
    # have different ones, spread as in the corpus.  A word that they lack is thus always less likely in them.
    whole, extra = float(n + different + 1), float(own + 1)
    chance = (F.col("n") + 1) / F.lit(whole)
    words = words.withColumn("p", chance).withColumn("q", (F.col("m") + extra * F.col("p")) / F.lit(m + extra))
    unseen = tuple(round(-np.log(x) * UNIT) for x in (1 / whole, extra / whole / (m + extra)))

    def changed(count: str, first: str, alone: str) -> Column:
        given = F.col(count) / (F.col(first) + 1)
        return F.when(F.col(count) > 0, _millionths(1 - PAIR_SHARE + PAIR_SHARE * given / F.col(alone))).otherwise(0)

    level = F.floor(8 * F.log2(F.col("n") + F.col("m"))).cast("int").alias("level")
    firsts = words.select(F.col("word").alias("before"), F.col("n").alias("first_n"), F.col("m").alias("first_m"))
    of_pairs = pairs.where("before != 0").join(words.select("word", "p", "q"), "word").join(firsts, "before").select(
        _pair_key().alias("key"), changed("n", "first_n", "p").alias("corpus"), changed("m", "first_m", "q").alias("target"),
        F.lit(0).alias("words"), level)
    of_words = words.select(F.col("word").alias("key"), _millionths(F.col("p")).alias("corpus"),
                            _millionths(F.col("q")).alias("target"), F.lit(1).alias("words"), level)
    values = written(of_words.unionAll(of_pairs), "losses")
    least, held = 1 << 30, 0
    for row in sorted(values.groupBy("level").count().collect(), reverse=True):  # some hundred levels at most
        held += row["count"]
        if held > LOOKED_UP:
            break
        least = row["level"]
    columns = ["key", "corpus", "target", "words"]
    rows = values.where(F.col("level") >= least).select(columns).toArrow()
    keys = rows["key"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(keys)
    lookup = Lookup(keys[order], np.array([rows[c].to_numpy() for c in columns[1:]], np.int32)[:, order])
    return Models(lookup, values.where(F.col("level") < least).select(columns), unseen)


def scored(docs: DataFrame, models: Models) -> DataFrame:
    """doc_id, n_words, corpus_loss and target_loss (means over the words), score (their difference).

    Texts without words, and NULL, have losses and score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models.frequent)  # about 10 MB at most

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup, row = shared.value, TaskContext.get().partitionId() << 40
        for batch in slices(batches):
            for first, before, words, ends in _words(batch.column(1)):
                counts = np.diff(ends)
                text, follows = np.repeat(np.arange(counts.size), counts), before != 0
                keys = np.concatenate([words, _pair_keys(before, words)[follows]])
                text = np.concatenate([text, text[follows]])
                at = lookup.places(keys)
                found = at >= 0
                sums = [np.bincount(text[found], v[at[found]], counts.size).astype(np.int64) for v in lookup.values]
                left = text[~found]
                offsets = np.append(0, np.cumsum(np.bincount(left, minlength=counts.size))).astype(np.int32)
                others = pa.array(keys[~found][np.argsort(left, kind="stable")].view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, counts.size), pa.array(np.arange(row, row + counts.size)),
                     pa.array(counts.astype(np.int64)), *map(pa.array, sums), pa.ListArray.from_arrays(offsets, others)],
                    ["doc_id", "row", "n_words", "corpus", "target", "words", "others"])
                row += counts.size

    schema = "doc_id long, row long, n_words long, corpus long, target long, words long, others array<long>"
    rows = written(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(look_up, schema), "looked-up")
    joined = rows.select("row", F.explode("others").alias("key")).join(models.others, "key").groupBy("row").agg(
        *[F.sum(c).alias(f"more_{c}") for c in ("corpus", "target", "words")])

    def total(column: str) -> Column:
        return F.col(column) + F.coalesce(f"more_{column}", F.lit(0))

    def mean(column: str, unseen: int) -> Column:
        loss = total(column) + (F.col("n_words") - total("words")) * F.lit(unseen)
        return F.when(F.col("n_words") > 0, loss / F.col("n_words") / UNIT).otherwise(0.0)

    return rows.drop("others").join(joined, "row", "left").select(
        "doc_id", "n_words", mean("corpus", models.unseen[0]).alias("corpus_loss"),
        mean("target", models.unseen[1]).alias("target_loss")).withColumn(
        "score", F.col("target_loss") - F.col("corpus_loss"))
