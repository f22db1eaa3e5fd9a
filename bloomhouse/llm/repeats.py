"""Periodic runs of words: stretches of a text that repeat one block of words at least twice in a row.

Periods under SHORT are found by comparing the text with itself at every such lag.  Longer ones are found scale
by scale, each for periods from its span to twice that.  At each scale a text is covered with windows as long as
the span, and the smallest hash of a few consecutive words is marked in each.  Inside a run, what a window marks
is marked again one period later, so equal marks at a fitting distance lead to the run, which is then extended
to both sides.

Words that already repeat with a much shorter period would all be marked, at every distance.  They are left out:
a run without other words consists of two touching runs of one shorter period, and is found from those.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bloomhouse.llm.text import mixed_bits, place_hashes, powers, stretches, word_places

#: Words that a run has at least; it also has at least two periods.
LEAST = 12
#: Periods from here on are found by marked words; a power of two, at least 2 * LEAST.
SHORT = 32
_NONE = np.uint64((1 << 64) - 1)
_SCHEMA = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"

#: Runs as rows of (text, start, length, period).
Runs = np.ndarray


class _Joined:
    """The words of some texts in one array, with a value after each text that occurs nowhere else."""

    def __init__(self, words: np.ndarray, ends: np.ndarray, texts: np.ndarray) -> None:
        sizes = np.diff(ends)[texts] + 1
        self.texts, self.after = texts, np.cumsum(sizes)
        self.base = self.after - sizes
        source = np.arange(sizes.sum()) + np.repeat(ends[:-1][texts] - self.base, sizes)
        self.words = np.append(words, np.uint64(0))[source]
        self.words[self.after - 1] = mixed_bits(texts.astype(np.uint64) ^ np.uint64(0xA5A5A5A500000000))
        self.up, self.down = powers(1 << max(20, int(2 * self.words.size).bit_length()))
        self.sums = np.zeros(self.words.size + 1, np.uint64)
        np.cumsum(self.words * self.up[:self.words.size], out=self.sums[1:])

    def blocks(self, size: int, first: int = 0, last: int | None = None) -> np.ndarray:
        """A hash of the `size` words from each position, or from `first` to `last`."""
        last = self.words.size - size + 1 if last is None else last
        return mixed_bits((self.sums[first + size:last + size] - self.sums[first:last]) * self.down[first:last])

    def places(self, runs: Runs) -> np.ndarray:
        """Where runs of these texts begin."""
        return self.base[np.searchsorted(self.texts, runs[:, 0])] + runs[:, 1]

    def _agreeing(self, at: np.ndarray, lags: np.ndarray, step: int) -> np.ndarray:
        """How many words from `at` on, or before it, equal those one lag later."""
        size = np.zeros(at.size, np.int64)
        room = self.words.size - at - lags if step > 0 else at
        more = 1 << int(self.words.size).bit_length()
        while more := more // 2:
            fits = np.flatnonzero(size + more <= room)
            start = at[fits] + (size[fits] if step > 0 else -size[fits] - more)
            lag, stop = lags[fits], start + more
            same = (self.sums[stop] - self.sums[start]) * self.up[lag] == self.sums[stop + lag] - self.sums[start + lag]
            size[fits[same]] += more
        return size

    def extended(self, at: np.ndarray, lags: np.ndarray) -> Runs:
        """The runs of period `lags` around the positions `at`, without those of under two periods."""
        before, behind = self._agreeing(at, lags, -1), self._agreeing(at, lags, 1)
        whole = np.flatnonzero(before + behind >= np.maximum(lags, LEAST - lags))
        return self.rows(at[whole] - before[whole], (before + behind + lags)[whole], lags[whole])

    def rows(self, places: np.ndarray, lengths: np.ndarray, periods: np.ndarray) -> Runs:
        text = np.searchsorted(self.after, places, "right")
        return np.stack([self.texts[text], places - self.base[text], lengths, periods], 1)


def _distinct(runs: Runs) -> Runs:
    """Each run once, with its smallest period: multiples of it lead to the same stretch."""
    runs = runs[np.lexsort((runs[:, 3], runs[:, 2], runs[:, 1], runs[:, 0]))]
    return runs[np.append(True, (runs[1:, :3] != runs[:-1, :3]).any(1))[:len(runs)]]


def _short(joined: _Joined) -> Runs:
    """Runs with periods under SHORT, by direct comparison at each lag."""
    words, found = joined.words, []
    for lag in range(1, min(SHORT, words.size)):
        same = np.flatnonzero(words[lag:] == words[:-lag])
        if not same.size:
            continue
        new = np.flatnonzero(np.diff(same) > 1) + 1
        first, last = same[np.append(0, new)], same[np.append(new, same.size) - 1]
        size = last - first + 1
        whole = size >= max(lag, LEAST - lag)
        found.append(joined.rows(first[whole], size[whole] + lag, np.full(whole.sum(), lag)))
    return np.concatenate(found) if found else np.zeros((0, 4), np.int64)


def _sliding(values: np.ndarray, width: int, best: Callable) -> np.ndarray:
    """The least or greatest value of each window."""
    out, covered = values, 1
    while covered < width:
        step = min(covered, width - covered)
        out, covered = best(out[:-step], out[step:]), covered + step
    return out


def _marked_pairs(joined: _Joined, known: Runs, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and lags, from `span` to twice that, at which marked words repeat."""
    size = span // 2
    window, hashes = span - size + 1, joined.blocks(size)
    periodic = known[(known[:, 3] <= size // 3) & (known[:, 2] >= size)]
    if len(periodic):
        cover, places = np.zeros(hashes.size + 1, np.int64), joined.places(periodic)
        np.add.at(cover, places, 1)
        np.add.at(cover, places + periodic[:, 2] - size + 1, -1)
        hashes[np.cumsum(cover[:-1]) > 0] = _NONE
    edge = np.zeros(window - 1, np.uint64)
    least = _sliding(np.concatenate([edge, _sliding(hashes, window, np.minimum), edge]), window, np.maximum)
    marks = np.flatnonzero((least == hashes) & (hashes != _NONE))
    values = hashes[marks]
    order = np.argsort(values, kind="stable")
    marks, values = marks[order], values[order]
    at, lags = [], []
    for ahead in range(1, marks.size):
        far = marks[ahead:] - marks[:-ahead]
        near = (values[ahead:] == values[:-ahead]) & (far < 2 * span)
        if not near.any():
            break
        near &= far >= span
        at.append(marks[:-ahead][near])
        lags.append(far[near])
    return np.concatenate([*at, edge[:0].astype(int)]), np.concatenate([*lags, edge[:0].astype(int)])


def _touching_pairs(joined: _Joined, known: Runs, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and lags at which a run's words repeat in the next run of the same, much shorter period."""
    long = known[(known[:, 3] <= span // 6) & (known[:, 2] >= span)]
    long = long[np.lexsort((long[:, 1], long[:, 3], long[:, 0]))]
    places, at, lags = joined.places(long), [], []
    stops = places + long[:, 2]
    same = (long[1:, 0] == long[:-1, 0]) & (long[1:, 3] == long[:-1, 3]) & (places[1:] <= stops[:-1])
    for i in np.flatnonzero(same):
        (one, two), period = places[i:i + 2], long[i, 3]
        turned = np.flatnonzero(joined.blocks(period, one, one + period) == joined.blocks(period, two, two + 1))
        most = min(long[i, 2], long[i + 1, 2], (stops[i + 1] - one) // 2, 2 * span - 1)
        for start in turned[:1]:
            fitting = np.arange(span + (two - one - start - span) % period, most + 1, period)
            at.append(np.maximum(one, two - fitting))
            lags.append(fitting)
    none = np.zeros(0, np.int64)
    return np.concatenate([*at, none]), np.concatenate([*lags, none])


def find_runs(words: np.ndarray, ends: np.ndarray) -> Runs:
    """All runs in the texts whose word hashes are words[ends[i]:ends[i + 1]], ordered by text, start and period."""
    lengths = np.diff(ends)
    known, span = np.zeros((0, 4), np.int64), SHORT
    texts = np.flatnonzero(lengths >= LEAST)
    if texts.size:
        known = _distinct(_short(_Joined(words, ends, texts)))
    while (texts := np.flatnonzero(lengths >= 2 * span)).size:
        joined, inside = _Joined(words, ends, texts), known[lengths[known[:, 0]] >= 2 * span]
        pairs = [_marked_pairs(joined, inside, span), _touching_pairs(joined, inside, span)]
        known = _distinct(np.concatenate([known, *[joined.extended(*p) for p in pairs]]))
        span *= 2
    return known[np.lexsort((known[:, 3], known[:, 1], known[:, 0]))]


def _collapsed(raw: np.ndarray, starts: np.ndarray, stops: np.ndarray, ends: np.ndarray, runs: Runs) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the texts without the repeats of their runs, words joined by one space, and each text's length."""
    repeats, first = np.zeros(starts.size + 1, np.int64), ends[runs[:, 0]] + runs[:, 1]
    np.add.at(repeats, first + runs[:, 3], 1)
    np.add.at(repeats, first + runs[:, 2], -1)
    kept = np.flatnonzero(np.cumsum(repeats[:-1]) == 0)
    text = np.searchsorted(ends, kept, "right") - 1
    more = np.append(text[1:] == text[:-1], False)[:kept.size]  # another word follows in the same text
    edges = np.zeros(raw.size + 2, np.int8)
    edges[starts[kept]] = 1
    edges[stops[kept] + more] -= 1
    data = raw.copy()
    data[stops[kept][more]] = ord(" ")
    sizes = np.bincount(text, stops[kept] - starts[kept] + more, ends.size - 1).astype(np.int64)
    return data[np.cumsum(edges[:raw.size], dtype=np.int8) > 0], sizes


def _without_repeats(texts: pa.Array) -> pa.Array:
    parts = []
    for _, raw, edges in stretches(texts):
        starts, stops = word_places(raw, edges)
        ends = np.searchsorted(starts, edges)
        runs = find_runs(place_hashes(raw, starts, stops, fold=False), ends)
        listed = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in (1, 2, 3)], ["start", "length", "period"])
        counts = np.searchsorted(runs[:, 0], np.arange(edges.size)).astype(np.int32)
        data, sizes = _collapsed(raw, starts, stops, ends, runs)
        offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
        collapsed = pa.StringArray.from_buffers(edges.size - 1, pa.py_buffer(offsets), pa.py_buffer(data))
        parts.append(pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(counts), listed), collapsed],
                                                ["runs", "collapsed"]))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(
        [("runs", pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))), ("collapsed", pa.string())]))


def without_repeats(text: Column) -> Column:
    """The periodic runs of a text and the text without their repeats.

    Words are whatever stands between ASCII white space, upper and lower case kept apart.  A run is a longest
    stretch of words in which words `period` apart are equal, with at least 12 words and two periods; `period`
    is the smallest such distance.

    Gives a struct: `runs`, an array of (start, length, period) counted in words from 0 and ordered by start and
    period; and `collapsed`, the words outside runs and the first period of each run, joined by single spaces.
    NULL and empty texts have no runs and an empty `collapsed`.  Words are compared by 64-bit hashes.
    """
    return F.arrow_udf(_without_repeats, _SCHEMA)(text)


def run_report(docs: DataFrame) -> DataFrame:
    """For each of `docs` (doc_id, text): its number of runs, the longest one, and checksums of its runs and collapsed text.

    The longest run is the first of those with the most words, then the one of the smallest period; without runs
    its columns are NULL.  `exponent_milli` is its number of periods in thousandths.  `runs_sha256` is over a line
    "start,length,period" for each run, `collapsed_sha256` over the text without repeats.  Rows stay as they are:
    repeated or NULL ids give a row each.
    """
    found = docs.select("doc_id", without_repeats(F.col("text")).alias("found")).select("doc_id", "found.*")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    order = F.transform("runs", lambda r: F.struct(r.length, (-r.start).alias("start"), (-r.period).alias("period")))
    longest = F.array_max(order)
    length, period = longest["length"], -longest["period"]
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-longest["start"]).alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
