"""Word hashes of many texts at once, for use inside tasks.

A word's hash is a polynomial of its bytes modulo 2**64 with random byte values, read off running sums over
the whole buffer, so there is no loop over words.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

_RANDOM = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 64, 256, np.uint64, endpoint=False)
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)
#: Bytes hashed at a time, which take some fifty times as much memory; a longer text is hashed whole.
_CHUNK = 1 << 18

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Bytes of words: all but white space, or only letters and digits (every byte of a non-ASCII character counts as one).
UNSPACED = ~_SPACE
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what a task derives from a batch of long texts stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


@lru_cache(maxsize=2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of the hashes' base, and of its inverse."""
    made = []
    for base in (_BASE, _UNBASE):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        made.append(np.cumprod(steps, dtype=np.uint64))
    return made[0], made[1]


def mixed_bits(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; one-to-one."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


def _folded() -> np.ndarray:
    values = _RANDOM.copy()
    values[65:91] = values[97:123]
    return values


_FOLDED = _folded()


def stretches(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The bytes of `texts`, about 256 KB at a time: (first text, bytes, edges); NULL counts as empty.

    edges[i] to edges[i + 1] are the bytes of text first + i.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _CHUNK, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_places(raw: np.ndarray, edges: np.ndarray, inside: np.ndarray = UNSPACED) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of one stretch begin and end."""
    word = np.append(inside[raw], False)
    breaks = np.zeros(raw.size + 1, bool)
    breaks[edges] = True
    before = np.append(False, word[:-1])
    return np.flatnonzero(word & (~before | breaks)), np.flatnonzero(before & (~word | breaks))


def place_hashes(raw: np.ndarray, starts: np.ndarray, stops: np.ndarray, fold: bool = True) -> np.ndarray:
    """Hashes of the bytes from `starts` to `stops`; with `fold`, A to Z are taken as a to z."""
    up, down = powers(1 << max(18, int(raw.size).bit_length()))
    sums = np.zeros(raw.size + 1, np.uint64)
    np.cumsum((_FOLDED if fold else _RANDOM)[raw] * up[:raw.size], out=sums[1:])
    return mixed_bits((sums[stops] - sums[starts]) * down[starts])


def word_hashes(texts: pa.Array, inside: np.ndarray = UNSPACED,
                stems: tuple[int, ...] = ()) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashes of the words of `texts`, A to Z taken as a to z; NULL counts as empty.

    Yields (first text, hashes, ends) for one stretch of texts after another; ends[i] to ends[i + 1] are
    the hashes of text first + i.  With `stems`, hashes has one more row for each number of bytes: the
    hashes of the words cut to so many bytes.
    """
    for first, raw, edges in stretches(texts):
        starts, ends = word_places(raw, edges, inside)
        stops = np.stack([ends, *[np.minimum(ends, starts + n) for n in stems]]) if stems else ends
        yield first, place_hashes(raw, starts, stops), np.searchsorted(starts, edges)
