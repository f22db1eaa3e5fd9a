"""Quality classifier: a sparse ensemble of rules over text statistics.

Shallow boosted trees are grown on a bounded sample of labelled documents.  Every path from a root is a
rule, a few comparisons that must all hold.  A lasso logistic regression keeps the rules that matter, and
the result is one Spark column expression over the statistics, which can be read and reviewed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from bloomhouse.llm.samples import labelled_sample
from bloomhouse.llm.text import word_hashes

SAMPLE, TREES, DEPTH, LEAST = 1500, 20, 3, 10

STATISTICS = ["words", "word_length", "distinct_words", "top_word", "upper", "digits", "symbols", "stops",
              "lines", "word_ends", "other_bytes"]
_CODES = np.arange(256)
#: Bytes counted for each text, as shares of its bytes.
_CLASSES = {"upper": (_CODES > 64) & (_CODES < 91), "digits": (_CODES > 47) & (_CODES < 58),
            "symbols": np.isin(_CODES, list(b"#$%&*+/<=>@[]\\^_`{|}~!")), "stops": np.isin(_CODES, list(b".,;:?")),
            "lines": _CODES == 10, "other_bytes": _CODES > 127}

Rule = tuple[tuple[str, bool, float], ...]  # statistic, above (or else at most), value


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row for each text, one column for each of STATISTICS; all 0 for NULL, empty and wordless texts."""
    out = np.zeros((len(texts), len(STATISTICS)))
    raw = [t.encode() if t else b"" for t in texts.to_pylist()]
    for first, hashes, ends in word_hashes(texts):
        for i, (a, b) in enumerate(zip(ends, ends[1:], strict=False), first):
            n, data = int(b - a), np.frombuffer(raw[i], np.uint8)
            if not n:
                continue
            kinds, counts = np.unique(hashes[a:b], return_counts=True)
            seen = np.bincount(data, minlength=256)
            shares = {k: seen[c].sum() / data.size for k, c in _CLASSES.items()}
            spaces = seen[32] + seen[9:14].sum()
            shares |= {"words": n, "word_length": (data.size - spaces) / n, "distinct_words": kinds.size / n,
                       "top_word": counts.max() / n, "word_ends": seen[[33, 46, 63]].sum() / n}
            out[i] = [shares[k] for k in STATISTICS]
    return out


def _split(x: np.ndarray, target: np.ndarray) -> tuple[int, float] | None:
    """The column and value whose split leaves the least squared error."""
    best, found, n = 1e-12, None, len(target)
    base = target.sum() ** 2 / n
    for column in range(x.shape[1]):
        order = np.argsort(x[:, column], kind="stable")
        values, sums = x[order, column], np.cumsum(target[order])
        left = np.arange(1, n)
        gain = sums[:-1] ** 2 / left + (sums[-1] - sums[:-1]) ** 2 / (n - left) - base
        gain[(values[1:] == values[:-1]) | (left < LEAST) | (n - left < LEAST)] = 0
        at = int(gain.argmax()) if n > 1 else 0
        if n > 1 and gain[at] > best:
            best, found = gain[at], (column, float((values[at] + values[at + 1]) / 2))
    return found


def _grow(x: np.ndarray, target: np.ndarray, rows: np.ndarray, path: Rule, rules: set[Rule], out: np.ndarray) -> None:
    """Split `rows` on; collects each node's path as a rule and sets `out` to the leaves' means."""
    out[rows] = target[rows].mean()
    if path:
        rules.add(path)
    split = _split(x[rows], target[rows]) if len(path) < DEPTH and len(rows) >= 2 * LEAST else None
    if split:
        column, value = split
        above = x[rows, column] > value
        for side in (True, False):
            _grow(x, target, rows[above == side], (*path, (STATISTICS[column], side, value)), rules, out)


def _holds(rule: Rule, x: np.ndarray) -> np.ndarray:
    return np.all([(x[:, STATISTICS.index(name)] > value) == above for name, above, value in rule], 0)


def tree_rules(x: np.ndarray, labels: np.ndarray, seed: int = 1) -> list[Rule]:
    """The paths of boosted trees, each grown on half of the examples."""
    random, total, rules = np.random.default_rng(seed), np.zeros(len(labels)), set()
    for _ in range(TREES):
        left = labels - 1 / (1 + np.exp(-total))
        step, half = np.zeros(len(labels)), np.sort(random.permutation(len(labels))[:max(1, len(labels) // 2)])
        grown: set[Rule] = set()
        _grow(x, left, half, (), grown, step)
        rules |= grown
        total += 2 * step
    return sorted(rules)


def lasso(on: np.ndarray, labels: np.ndarray, penalty: float = 0.002, steps: int = 500) -> tuple[np.ndarray, float]:
    """Weights and offset of an L1-penalised logistic regression, by accelerated proximal gradient steps."""
    on = np.column_stack([on, np.ones(len(on))]).astype(float)
    speed = 4 * len(on) / np.linalg.norm(on, 2) ** 2
    weights = ahead = np.zeros(on.shape[1])
    for k in range(steps):
        moved = ahead - speed * on.T @ (1 / (1 + np.exp(-on @ ahead)) - labels) / len(on)
        moved[:-1] = np.sign(moved[:-1]) * np.maximum(np.abs(moved[:-1]) - speed * penalty, 0)
        ahead, weights = moved + k / (k + 3) * (moved - weights), moved
    return weights[:-1], float(weights[-1])


@dataclass
class RuleEnsemble:
    rules: list[tuple[Rule, float]]
    offset: float

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray) -> "RuleEnsemble":
        rules = tree_rules(x, labels)
        if not rules:
            return cls([], float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))))
        weights, offset = lasso(np.column_stack([_holds(r, x) for r in rules]), labels)
        return cls([(r, float(w)) for r, w in zip(rules, weights, strict=True) if abs(w) > 1e-6], offset)

    def column(self, prefix: str = "") -> Column:
        """The score, 0 to 1, as an expression over the columns of STATISTICS, with `prefix` before their names."""
        total = F.lit(self.offset)
        for rule, weight in self.rules:
            holds = F.lit(True)
            for name, above, value in rule:
                statistic = F.col(prefix + name)
                holds &= statistic > value if above else statistic <= value
            total += F.when(holds, F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def fit(docs: DataFrame, labels: DataFrame, usable: Column | None = None, each: int = SAMPLE) -> RuleEnsemble:
    """Train on `docs` (doc_id, text) with `labels` (doc_id, quality: 1 good, 0 poor), at most `each` of either.

    Without any labelled document every score is 0.5.
    """
    sample = labelled_sample(docs, labels, "quality", each, F.lit(True) if usable is None else usable)
    return RuleEnsemble.fit(text_statistics(pa.array(sample["text"], pa.large_string())),
                            sample["label"].to_numpy(float))


def measured(docs: DataFrame, prefix: str = "") -> DataFrame:
    """`docs` with the columns of STATISTICS, `prefix` before their names.  Only the texts travel to Python."""
    names = [prefix + name for name in STATISTICS]

    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.StructArray.from_arrays([pa.array(column) for column in text_statistics(texts).T], names)

    found = F.arrow_udf(measure, StructType([StructField(n, DoubleType()) for n in names]))("text")
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in names]
    return docs.select(*kept, found.alias("_measured")).select(*kept, "_measured.*")


def scored(docs: DataFrame, ensemble: RuleEnsemble) -> DataFrame:
    """doc_id, the statistics, and score: how likely a document is of good quality."""
    return measured(docs.select("doc_id", "text")).withColumn("score", ensemble.column()).drop("text")


def good(docs: DataFrame, ensemble: RuleEnsemble, least: float = 0.3) -> DataFrame:
    """The rows of `docs` with a score of `least` or more, with all their columns."""
    return measured(docs, "_text_").where(ensemble.column("_text_") >= least).select(*docs.columns)
