"""Best-fit packing of documents into sequences, planned on a histogram of lengths.

How pieces fill sequences depends only on how many pieces of each length there are.  The plan is made
on those counts, at most one for each length up to the sequence size, and consists of runs: so many
pieces of a length go to so many consecutive sequences at one offset.  A piece then finds its place by its
rank among the pieces of its length.
"""

import zlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bloomhouse.llm.numbering import numbered
from bloomhouse.llm.storage import written
from bloomhouse.llm.text import slices
from bloomhouse.llm.tokens import encoder

#: Texts tokenized at a time, and words that a worker remembers.  Both are low, as packing often follows other steps
#: whose memory the executor still holds.
TEXTS, WORDS = 200, 300_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int) -> DataFrame:
    """The token ids of each document of `docs` (doc_id, text), with `end_id` after them, as pieces.

    A document of more than `size` ids is cut into pieces of `size` ids; the first takes what is left over.
    NULL text counts as empty: one piece with the end id alone.  `ids_crc32` is the checksum of a piece's
    ids as little-endian unsigned 32-bit integers.
    """
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, WORDS).encode
        for batch in slices(batches, TEXTS):
            rows = []
            ids = encode([t or "" for t in batch.column(1).to_pylist()])
            for doc, data in zip(batch.column(0).to_pylist(), ids, strict=True):
                data += end
                n = len(data) // 4
                edges = [0, *range(n % size or min(n, size), n + 1, size)]
                rows += [(doc, i, a, b - a, zlib.crc32(data[4 * a:4 * b]))
                         for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False))]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def best_fit(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int]]:
    """Runs (length, first rank, first sequence, offset) that place `counts` pieces of each length.

    Longest first, each piece goes to the sequence with the least room that still holds it.
    """
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free ids: runs of sequences (first, how many)
    runs, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            free = min((r for r, held in room.items() if held and r >= length), default=0)
            if not free:
                more = -(-left // (size // length))
                room[free := size].append((opened, more))
                opened += more
            first, many = room[free].pop()
            taken = min(many, max(1, left // (free // length)))  # no more than this length can fill
            if taken < many:
                room[free].append((first + taken, many - taken))
            runs.append((length, rank, first, size - free))
            room[free - length].append((first, taken))
            room.pop(0, None)
            rank, left = rank + taken, left - taken
    return runs


def packed(pieces: DataFrame, size: int) -> DataFrame:
    """`pieces` (doc_id, piece, length, ...) with `sequence_id` and `offset` (long): their places in sequences.

    Every piece gets a place; the pieces of a sequence follow each other without gaps from offset 0.  A length
    must lie between 1 and `size`.  Equal rows, as of a repeated document, get a place each.  `pieces` is read
    three times, so pass a written table.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = defaultdict(list)
    for length, rank, sequence, offset in best_fit(counts, size):
        places[length].append((rank, sequence, offset))
    plan = pieces.sparkSession.createDataFrame(
        list(places.items()), "_length long, _runs array<struct<rank: long, sequence: long, offset: long>>")
    ranked = numbered(pieces, ["doc_id", "piece"], within=["length"], name="_place")
    run = F.element_at(F.filter("_runs", lambda r: r["rank"] <= F.col("_place")), -1)
    # At most one row for each length up to the sequence size.
    return (ranked.join(F.broadcast(plan), F.col("length") == F.col("_length")).withColumn("_run", run)
            .withColumns({"sequence_id": F.col("_run.sequence") + F.col("_place") - F.col("_run.rank"),
                          "offset": F.col("_run.offset")})
            .drop("_length", "_runs", "_place", "_run"))


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 2) -> DataFrame:
    """Tokenize `docs` and pack the pieces: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    return packed(written(token_pieces(docs, tokenizer, size, end_id), "pieces"), size)
