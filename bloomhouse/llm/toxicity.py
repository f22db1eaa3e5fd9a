"""Toxicity classifier: a small convolutional network over hashed words.

Words and their stems are hashed to embeddings, so that inflected forms share what is learned; filters over one, two and three words slide along the text, and the
strongest response of each filter decides.  A single insult in a long text therefore counts as much as in
a short one.  The network learns from all labelled documents, in portions that many tasks read at the same time.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bloomhouse.llm.examples import labelled
from bloomhouse.llm.sums import SUMMANDS, added_up, summand
from bloomhouse.llm.text import ALPHANUMERIC, slices, word_hashes

#: A stem is a word cut to so many bytes.
STEMS = (4, 5)
WIDTHS, FILTERS, DIMENSIONS, BUCKETS = (1, 2, 3), 8, 8, 1 << 16
#: Labelled documents that a task learns from at a time.
PORTION = 4000
#: What tasks learned is added up in whole parts of this size.
UNIT = 1 << 24
#: Clean documents that a language needs for a threshold of its own: with fewer, no text lies beyond the quantile.
LEAST_CLEAN = 200
#: Labelled texts that a word must stand in to count.
RARE = 8
#: Standard errors by which a word's rates in the classes must differ to begin with a meaning.
SURE = 4
THRESHOLD = 0.3


def _words(texts: pa.Array) -> Iterator[np.ndarray]:
    """The buckets of each text's words and stems; bucket 0 stands around the text, so that every text has words."""
    edge = np.zeros((1 + len(STEMS), max(WIDTHS) - 1), np.int32)
    salts = np.arange(1 + len(STEMS), dtype=np.uint64)[:, None]
    for _, hashes, ends in word_hashes(texts, ALPHANUMERIC, STEMS):
        buckets = ((hashes + salts) % np.uint64(BUCKETS - 1)).astype(np.int32) + 1
        for a, b in zip(ends, ends[1:], strict=False):
            yield np.concatenate([edge, buckets[:, a:b], edge], 1)


@dataclass
class Network:
    embeddings: np.ndarray
    filters: list[np.ndarray]  # width x dimensions x filters, for each width
    biases: np.ndarray
    output: np.ndarray
    offset: float = 0.0
    #: Scores from which a text counts as toxic, by language; others use THRESHOLD.
    thresholds: dict[str, float] = field(default_factory=dict)

    def numbers(self) -> np.ndarray:
        """All that is learned, as one array."""
        return np.concatenate([self.embeddings.ravel(), *[f.ravel() for f in self.filters], self.biases, self.output, [self.offset]])

    def changed(self, change: np.ndarray) -> "Network":
        """A network whose `numbers` are those of this one plus `change`."""
        parts = [self.embeddings, *self.filters, self.biases, self.output]
        *new, offset = np.split(self.numbers() + change, np.cumsum([p.size for p in parts]))
        embeddings, *filters, biases, output = [n.reshape(p.shape) for n, p in zip(new, parts, strict=True)]
        return Network(embeddings, filters, biases, output, float(offset[0]))

    @classmethod
    def new(cls, seed: int) -> "Network":
        random = np.random.default_rng(seed)
        return cls(random.normal(0, 0.1, (BUCKETS, DIMENSIONS)),
                   [random.normal(0, (w * DIMENSIONS) ** -0.5, (w, DIMENSIONS, FILTERS)) for w in WIDTHS],
                   np.zeros(FILTERS * len(WIDTHS)), random.normal(0, 0.3, FILTERS * len(WIDTHS)))

    def vectors(self, words: np.ndarray) -> np.ndarray:
        return sum(self.embeddings[row] for row in words)

    def responses(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response to a text, and where it begins."""
        vectors, best, at = self.vectors(words), [], []
        for kernel in self.filters:
            n = len(vectors) - len(kernel) + 1
            out = sum(vectors[i:i + n] @ k for i, k in enumerate(kernel))
            at.append(out.argmax(0))
            best.append(out.max(0))
        return np.concatenate(best) + self.biases, np.concatenate(at)

    def score(self, words: np.ndarray) -> float:
        total = np.maximum(self.responses(words)[0], 0) @ self.output + self.offset
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def _learn(net: Network, words: list[np.ndarray], labels: np.ndarray, rare: np.ndarray, speeds: list[float],
           seed: int) -> None:
    """Change the network by Adam, once for each document and speed."""
    dense = [*net.filters, net.biases, net.output]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in dense]
    squares, random, step = np.zeros(BUCKETS), np.random.default_rng(seed), 0
    for speed in speeds:
        for i in random.permutation(len(words)):
            step += 1
            best, at = net.responses(words[i])
            active = np.maximum(best, 0)
            error = 1 / (1 + np.exp(-np.clip(active @ net.output + net.offset, -30, 30))) - labels[i]
            back = error * net.output * (best > 0)
            grads, rows, changes = [], [], []
            for k, kernel in enumerate(net.filters):
                part = slice(k * FILTERS, (k + 1) * FILTERS)
                seen = words[i][:, at[part][None, :] + np.arange(len(kernel))[:, None]]
                grads.append(np.einsum("wfd,f->wdf", net.vectors(seen), back[part]))
                rows.append(seen.ravel())
                change = np.einsum("wdf,f->wfd", kernel, back[part]).reshape(-1, DIMENSIONS)
                changes.append(np.tile(change, (len(seen), 1)))
            for p, g, (m, v) in zip(dense, [*grads, back, error * active], moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= speed * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
            net.offset -= speed * error
            touched, change = np.concatenate(rows), np.concatenate(changes)
            change[rare[touched]] = 0
            np.add.at(squares, touched, (change ** 2).mean(1))
            np.add.at(net.embeddings, touched, -speed * change / (np.sqrt(squares[touched]) + 1e-3)[:, None])


def train(examples: DataFrame, seed: int = 1, rate: float = 0.02) -> Network:
    """Fit the network to all `examples` (text, label, portion), four times to each.

    A task learns a portion twice, from the same network as all others; then they all go on from the mean of
    what they learned.  The same examples always give the same network.
    """
    portions = examples.select("portion").distinct().count()
    counts = _word_counts(examples)
    net = Network.new(seed)
    rare = _start_from_counts(net, counts)
    for first in (1, 3):
        shared = examples.sparkSession.sparkContext.broadcast((net, rare))  # a fixed size, about 4 MB
        changes = examples.select("text", "label", "portion").groupBy("portion").applyInArrow(
            _learner(shared, [rate / first, rate / (first + 1)], seed + first), SUMMANDS)
        net = net.changed(added_up(changes, net.numbers().size) / (UNIT * portions))
    return net


def _learner(shared: Broadcast, speeds: list[float], seed: int) -> Callable:
    """What a task does with a portion: let the network learn from it, and return the changes as parts of UNIT."""

    def learn(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).sort_by([("text", "ascending"), ("label", "ascending")])
        before, rare = shared.value
        after = before.changed(np.zeros(before.numbers().size))
        _learn(after, list(_words(rows["text"].combine_chunks())), rows["label"].to_numpy(), rare, speeds, seed)
        yield summand(np.rint((after.numbers() - before.numbers()) * UNIT))

    return learn


def _word_counts(examples: DataFrame) -> np.ndarray:
    """How many texts of either class have a word in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in slices(batches):
            for words, label in zip(_words(batch.column(0)), batch.column(1).to_pylist(), strict=True):
                counts[label, np.unique(words)] += 1
        if counts.any():
            yield summand(counts.ravel())

    return added_up(examples.select("text", "label").mapInArrow(count, SUMMANDS), 2 * BUCKETS).reshape(2, BUCKETS)


def _start_from_counts(net: Network, counts: np.ndarray) -> np.ndarray:
    """Begin with each word's log-odds of standing in a toxic text in one dimension; returns the rare words.

    Max pooling passes a gradient only to the strongest word; from random embeddings most steps
    would go to words that mean nothing.  Words of fewer than RARE texts stay at zero, like unseen ones.
    """
    texts = counts[:, 0] + 2.0  # bucket 0 stands in every text
    rates = (counts + 1) / texts[:, None]
    spread = np.sqrt(rates[0] / texts[0] + rates[1] / texts[1])
    telling = np.abs(rates[1] - rates[0]) > SURE * spread
    net.embeddings[:, 0] = np.where(telling, np.clip(np.log(rates[1] / rates[0]), -3, 3) / 2, 0)
    rare = counts.sum(0) < RARE
    net.embeddings[rare] = 0
    return rare


def calibrate(net: Network, held: DataFrame, keep: float = 0.995) -> None:
    """Set each language's threshold so that at least `keep` of its clean texts in `held` (text, label, lang) stay.

    No threshold is under THRESHOLD.  Scores are rounded, so that a language has few different ones.
    """
    clean = held.where((F.col("label") == 0) & F.col("lang").isNotNull()).select(
        "lang", F.round(_score_column(held, net), 4).alias("score"))
    found = clean.groupBy("lang").agg(F.count(F.lit(1)).alias("texts"), F.percentile("score", F.lit(keep)).alias("least"))
    for row in found.where(F.col("texts") >= LEAST_CLEAN).collect():
        net.thresholds[row["lang"]] = max(THRESHOLD, row["least"])


def fit(docs: DataFrame, labels: DataFrame, usable: Column | None = None) -> Network | None:
    """Train on all of `docs` (doc_id, text, lang) with `labels` (doc_id, toxic); None without examples of both classes.

    A fifth of each class is kept out of training; its clean documents set the thresholds by language.
    """
    examples = labelled(docs, labels, "toxic", F.lit(True) if usable is None else usable)
    trained = examples.where(F.col("place") % 5 != 4)
    texts = [row["count"] for row in trained.groupBy("label").count().collect()]
    if len(texts) < 2:
        return None
    portions = -(-sum(texts) // PORTION)
    net = train(trained.withColumn("portion", F.floor(F.col("place") / 5) % portions))
    if "lang" in examples.columns:
        calibrate(net, examples.where(F.col("place") % 5 == 4))
    return net


def _score_column(docs: DataFrame, net: Network | None) -> Column:
    """The score of `text`; only the texts travel to Python."""
    shared = docs.sparkSession.sparkContext.broadcast(net)  # a fixed size, about 4 MB

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([0.0 if shared.value is None else shared.value.score(w) for w in _words(texts)], pa.float64())

    return F.arrow_udf(score, "double")("text")


def _threshold(docs: DataFrame, net: Network | None) -> Column:
    """The score from which a document counts as toxic in its language."""
    least = F.lit(THRESHOLD if net else 1.0)
    for language, value in (net.thresholds if net and "lang" in docs.columns else {}).items():
        least = F.when(F.col("lang") == language, F.lit(value)).otherwise(least)
    return least


def scored(docs: DataFrame, net: Network | None) -> DataFrame:
    """doc_id, score (0 to 1) and toxic (score at or above the threshold of the document's language).

    NULL and empty texts get the score of a text without words.  Without a network every score is 0.
    """
    found = docs.select("doc_id", _score_column(docs, net).alias("score"), _threshold(docs, net).alias("least"))
    return found.select("doc_id", "score", (F.col("score") >= F.col("least")).alias("toxic"))


def without_toxic(docs: DataFrame, net: Network | None) -> DataFrame:
    """The rows of `docs` that don't count as toxic, with all their columns.  NULL and empty texts stay."""
    has_text = F.coalesce(F.col("text"), F.lit("")) != ""
    return docs.where(~has_text | (_score_column(docs, net) < _threshold(docs, net)))
