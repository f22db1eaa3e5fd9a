"""Language identification by the rank order of frequent letter n-grams.

A language's profile lists the SIZE most frequent n-grams of its texts, up to three letters long, the most frequent
first.  A text gets a list of its own, and each of its n-grams adds how many places it stands away from its place
in a profile, or SIZE if the profile lacks it.  The language with the smallest sum is predicted.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: N-grams in a profile, and at most in the list of a text.
SIZE = 300
#: Languages that can be learned; more distinct values mean that the column holds no languages.
LANGUAGES = 10_000
#: Predicted for texts without letters.
UNKNOWN = "und"
_BITS = 21  # of one character
_BREAK = 1  # between words
_PIECE = 1 << 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def _piece_ngrams(text: str) -> np.ndarray:
    signs = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    signs[~_letters()[signs]] = _BREAK
    signs = signs[np.append(True, (signs[1:] != _BREAK) | (signs[:-1] != _BREAK))]
    pairs = signs[:-1] << _BITS | signs[1:]
    triples = (pairs[:-1] << _BITS | signs[2:])[signs[1:-1] != _BREAK]
    return np.concatenate([signs[signs != _BREAK], pairs, triples])


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a text, packed into integers, and how often each occurs.

    Capitals count as small letters.  Words include the break before and after them.  A text of over a million
    characters is counted in pieces, and a word that is cut there counts as two.
    """
    parts = [np.unique(_piece_ngrams(text[i:i + _PIECE]), return_counts=True) for i in range(0, len(text), _PIECE)]
    if len(parts) == 1:
        return parts[0]
    found, where = np.unique(np.concatenate([np.zeros(0, np.int64), *[p[0] for p in parts]]), return_inverse=True)
    times = np.concatenate([np.zeros(0, np.int64), *[p[1] for p in parts]])
    return found, np.bincount(where, times, found.size).astype(np.int64)


def _ranked(found: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams and their places; equally frequent ones share the middle of theirs."""
    best = np.lexsort((found, -times))[:SIZE]
    _, tied = np.unique(-times[best], return_inverse=True)
    return found[best], (np.bincount(tied, np.arange(best.size)) / np.bincount(tied))[tied]


@dataclass
class Profiles:
    """`places[i]` holds the place of each of `ngrams` in the profile of languages[i], or NaN."""

    languages: list[str]
    ngrams: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, ranked: dict[str, list[int]]) -> "Profiles":
        """From the n-grams of each language in order of frequency."""
        languages = sorted(ranked)
        known = np.unique(np.array([n for found in ranked.values() for n in found], np.int64))
        places = np.full((len(languages), known.size + 1), np.nan)
        for row, language in zip(places, languages, strict=True):
            row[np.searchsorted(known, ranked[language])] = np.arange(len(ranked[language]))
        return cls(languages, known, places)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language, the first by name among equals, and how near it is, from 0 to 1."""
        found, places = _ranked(*ngrams(text or ""))
        if not self.languages or not found.size:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.ngrams, found), self.ngrams.size - 1)
        at[self.ngrams[at] != found] = self.ngrams.size
        apart = np.nan_to_num(np.abs(self.places[:, at] - places), nan=SIZE).sum(1)
        best = int(apart.argmin())
        return self.languages[best], float(1 - apart[best] / (SIZE * found.size))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts: dict[str, list[str]] = {}
        for language, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            texts.setdefault(language, []).append(text)
        for language, several in texts.items():
            found, times = ngrams(" ".join(several))
            yield pa.RecordBatch.from_arrays([pa.array([language] * found.size, pa.string()), pa.array(found),
                                              pa.array(times)], ["language", "ngram", "times"])


def fit(docs: DataFrame, usable: Column | None = None) -> Profiles:
    """Learn from all of `docs` (text, lang) that have both a text and a language and are `usable`.

    Only the profiles reach the driver.  Fails if `lang` has over LANGUAGES different values.
    """
    rows = docs.where(F.lit(True) if usable is None else usable).where("text is not null and lang is not null")
    counts = rows.select("lang", "text").mapInArrow(_counted, "language string, ngram long, times long").groupBy(
        "language", "ngram").agg(F.sum("times").alias("times"))
    order = Window.partitionBy("language").orderBy(F.desc("times"), "ngram")
    best = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= SIZE)
    ranked: dict[str, list[int]] = {}
    found = best.select("language", "place", "ngram").limit(LANGUAGES * SIZE + 1).collect()
    if len(found) > LANGUAGES * SIZE:
        raise ValueError(f"lang has over {LANGUAGES} different values")
    for language, _, ngram in sorted(found):
        ranked.setdefault(language, []).append(ngram)
    return Profiles.of(ranked)


def predicted(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1: how near the text is to the profile of that language).

    NULL texts and texts without any letter are `und` with score 0, and so is every text if no language was
    learned.  Each row is judged by its text alone, so repeated or NULL ids don't matter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)  # at most SIZE places for each of LANGUAGES

    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(text.as_py()) for text in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())], ["lang_pred", "score"])

    judged = F.arrow_udf(predict, "struct<lang_pred: string, score: double>")("text")
    return docs.select("doc_id", judged.alias("judged")).select("doc_id", "judged.*")
