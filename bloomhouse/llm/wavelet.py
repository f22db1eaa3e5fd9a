"""Token ids as wavelet matrices: compact files that answer questions without being unpacked.

A wavelet matrix keeps one bit plane for each bit of a token's code.  With running counts of the set
bits it tells the token at a position, counts a token in any prefix and finds its occurrences.  Each
task writes one compressed Parquet file for its range of documents; the rows of a file are matrices
of about a million tokens, so that neither writing nor reading holds a shard in memory.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bloomhouse.llm.text import slices
from bloomhouse.llm.tokens import encoder

#: Tokens after which a matrix is closed, and bits for each running count.
BLOCK, STEP = 1 << 20, 512

INDEX = ("shard int, block int, n_tokens long, doc_ids array<long>, lengths array<long>, codes binary, "
         "zeros array<long>, planes array<binary>, counts array<binary>")
_ARROW = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("n_tokens", pa.int64()),
                    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("codes", pa.binary()),
                    ("zeros", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary())),
                    ("counts", pa.list_(pa.binary()))])


@dataclass
class WaveletMatrix:
    size: int
    codes: np.ndarray  # the distinct tokens, ascending; a token's code is its place here
    zeros: list[int]  # unset bits in each plane, highest bit first
    planes: list[np.ndarray]
    counts: list[np.ndarray]  # set bits before each STEP bits of a plane

    @classmethod
    def build(cls, tokens: np.ndarray) -> "WaveletMatrix":
        seen = np.zeros(int(tokens.max(initial=0)) + 1, bool)
        seen[tokens] = True
        codes = np.flatnonzero(seen).astype("<u4")
        order = (np.cumsum(seen) - 1).astype(np.uint16 if codes.size <= 1 << 16 else np.uint32)[tokens]
        zeros, planes, counts = [], [], []
        for bit in reversed(range(max(1, int(codes.size - 1).bit_length()))):
            ones = ((order >> bit) & 1).astype(bool)
            low = np.flatnonzero(~ones)  # positions part random bits faster than masks do
            zeros.append(low.size)
            order = np.concatenate([order.take(low), order.take(np.flatnonzero(ones))])
            packed = np.packbits(ones)
            padded = np.append(np.bitwise_count(packed), np.zeros(-packed.size % (STEP // 8), np.uint8))
            sums = padded.reshape(-1, STEP // 8).sum(1, dtype=np.uint32)
            planes.append(packed)
            counts.append(np.concatenate([[0], np.cumsum(sums)]).astype("<u4"))
        return cls(tokens.size, codes, zeros, planes, counts)

    def _ones(self, level: int, before: int) -> int:
        """Set bits of a plane before a position."""
        block, plane = before // STEP, self.planes[level]
        whole = plane[block * STEP // 8:before // 8]
        rest = int(plane[before // 8]) >> (8 - before % 8) if before % 8 else 0
        return int(self.counts[level][block]) + int(np.bitwise_count(whole).sum()) + rest.bit_count()

    def token(self, position: int) -> int:
        code = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[position // 8]) >> (7 - position % 8) & 1
            ones = self._ones(level, position)
            position = self.zeros[level] + ones if bit else position - ones
            code = 2 * code + bit
        return int(self.codes[code])

    def _span(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of `token` before `end` stand after the last plane."""
        code = int(np.searchsorted(self.codes, token))
        if code == self.codes.size or self.codes[code] != token:
            return 0, 0
        start = 0
        for level in range(len(self.planes)):
            a, b = self._ones(level, start), self._ones(level, end)
            up = code >> (len(self.planes) - 1 - level) & 1
            start, end = (self.zeros[level] + a, self.zeros[level] + b) if up else (start - a, end - b)
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of `token`, or those before position `end`."""
        start, stop = self._span(token, self.size if end is None else end)
        return stop - start

    def occurrences(self, token: int) -> np.ndarray:
        """The positions of `token`, ascending."""
        start, stop = self._span(token, self.size)
        at = np.arange(start, stop)
        for level in reversed(range(len(self.planes)) if stop > start else ()):
            bits = np.unpackbits(self.planes[level], count=self.size)
            up = start >= self.zeros[level]
            at = np.flatnonzero(bits == up)[at - (self.zeros[level] if up else 0)]
            start = int(at[0])
        return at

    def tokens(self) -> np.ndarray:
        """All tokens in order."""
        order = np.zeros(self.size, np.uint16 if self.codes.size <= 1 << 16 else np.uint32)
        for level in reversed(range(len(self.planes))):
            ones = np.unpackbits(self.planes[level], count=self.size).view(bool)
            before = np.empty_like(order)
            before[np.flatnonzero(~ones)] = order[:self.zeros[level]]
            before[np.flatnonzero(ones)] = order[self.zeros[level]:] | order.dtype.type(1 << len(self.planes) - 1 - level)
            order = before
        return self.codes[order]

    @classmethod
    def of_row(cls, row: dict) -> "WaveletMatrix":
        return cls(row["n_tokens"], np.frombuffer(row["codes"], "<u4"), row["zeros"],
                   [np.frombuffer(p, np.uint8) for p in row["planes"]],
                   [np.frombuffer(c, "<u4") for c in row["counts"]])


def write_index(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Write the ids of `docs` (doc_id, text), `end_id` after each document, in ascending order of doc_id.

    Each file holds one range of doc_ids; `shard` numbers the files in order.  NULL text is an empty document.
    Documents with a NULL doc_id come first; those that share a doc_id follow each other.
    """
    end = end_id.to_bytes(4, "little")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard, block = encoder(tokenizer).encode, TaskContext.get().partitionId(), 0
        ids, parts, held = [], [], 0

        def matrix() -> pa.RecordBatch:
            m = WaveletMatrix.build(np.frombuffer(b"".join(parts), "<u4"))
            row = {"shard": shard, "block": block, "n_tokens": m.size, "doc_ids": ids,
                   "lengths": [len(p) // 4 for p in parts], "codes": m.codes.tobytes(), "zeros": m.zeros,
                   "planes": [p.tobytes() for p in m.planes], "counts": [c.tobytes() for c in m.counts]}
            return pa.RecordBatch.from_pylist([row], _ARROW)

        for batch in slices(batches, 2000):
            keys, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for key, data in zip(keys, encode([t or "" for t in texts]), strict=True):
                ids.append(key)
                parts.append(data + end)
                held += len(data) // 4 + 1
                if held >= BLOCK:
                    yield matrix()
                    ids, parts, held, block = [], [], 0, block + 1
        if ids:
            yield matrix()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(build, INDEX).write.option("compression", "zstd").parquet(path)


def open_index(spark: SparkSession, path: str) -> DataFrame:
    """The matrices of an index, each with `first`: the tokens of all files and matrices before it."""
    index = spark.read.schema(INDEX).parquet(path)
    # One row for a million tokens.
    before = Window.partitionBy(F.lit(0)).orderBy("shard", "block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = index.select("shard", "block", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first"))
    return index.join(firsts, ["shard", "block"])


def stored_documents(spark: SparkSession, path: str) -> DataFrame:
    """What an index holds of each document: doc_id, start, n_tokens and the checksum of its ids (ids_crc32)."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                data = WaveletMatrix.of_row(row).tokens().tobytes()
                ends = np.cumsum([0, *row["lengths"]])
                sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(ends.tolist(), ends[1:].tolist(), strict=False)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["shard"]] * len(sums), pa.int32()), pa.array([row["block"]] * len(sums), pa.int32()),
                     pa.array(row["doc_ids"], pa.int64()), pa.array(ends[:-1], pa.int64()),
                     pa.array(row["lengths"], pa.int64()), pa.array(sums, pa.int64())],
                    ["shard", "block", "doc_id", "within", "n_tokens", "ids_crc32"])

    schema = "shard int, block int, doc_id long, within long, n_tokens long, ids_crc32 long"
    firsts = open_index(spark, path).select("shard", "block", "first")
    return spark.read.schema(INDEX).parquet(path).mapInArrow(unpack, schema).join(firsts, ["shard", "block"]).select(
        "doc_id", (F.col("first") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def occurrences(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Every occurrence of a token in an index: doc_id and position within the document."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                at = WaveletMatrix.of_row(row).occurrences(token)
                starts = np.cumsum([0, *row["lengths"]])
                doc = np.searchsorted(starts, at, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()).take(pa.array(doc)), pa.array(at - starts[doc], pa.int64())],
                    ["doc_id", "position"])

    return spark.read.schema(INDEX).parquet(path).mapInArrow(find, "doc_id long, position long")
