"""Ranked search of whole documents for the terms of query texts, by the Best Position Algorithm.

The documents are searched in blocks, each small enough for a task.  For every term a block has a list of the
documents that hold it, those with the greatest impact first.  A query reads the lists of its terms in parallel.
Whenever it meets a document, it looks up the document's impact and position in the other lists too.  A list's best
position is the last one before which all have been seen.  No unseen document can score more than the impacts at
the best positions together, so a query ends once that sum is below its k-th best score.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from bloomhouse.llm.storage import written
from bloomhouse.llm.text import ALPHANUMERIC, slices, word_hashes

#: Bytes of query texts that are searched for at a time; more are searched for in several passes.
QUERY_BYTES = 1 << 23
#: Postings, of 8 bytes and some, in a block of documents; a longer document is a block of its own.
POSTINGS = 1 << 20
#: Positions read at first in every list; later steps read twice as many each.
STEP = 16
_LAST = np.iinfo(np.int64).max  # stands for a NULL id

_FOUND = "doc_id long, length long, terms array<int>, times array<int>"
_RANKED = "query int, doc_id long, score long"


@dataclass
class Queries:
    """Query texts as their terms: `terms` holds all of them in order, `uses` those of each query with their counts."""

    terms: np.ndarray
    uses: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, texts: list[str | None]) -> "Queries":
        words = [h[a:b] for _, h, ends in word_hashes(pa.array(texts, pa.large_string()), ALPHANUMERIC)
                 for a, b in zip(ends[:-1], ends[1:], strict=True)]
        terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *words]))
        return cls(terms, [np.unique(np.searchsorted(terms, w), return_counts=True) for w in words])


@dataclass
class Corpus:
    """What the scores need of all documents: how many have terms, how many terms they have, and each term's weight."""

    documents: int
    terms: int
    weights: np.ndarray

    @classmethod
    def of(cls, documents: int, terms: int, holding: np.ndarray) -> "Corpus":
        """`holding` is the number of documents that hold each query term."""
        return cls(documents, terms, np.array([floor(1000 * log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()],
                                              np.int64))

    def impacts(self, lengths: np.ndarray, terms: np.ndarray, times: np.ndarray) -> np.ndarray:
        """What one use of each term adds to the score of a document in which it occurs `times` times."""
        relative = 75 + 25 * lengths * self.documents // max(1, self.terms)
        return self.weights[terms] * (1_000_000_000 * times // (1000 * times + 12 * relative))


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, `sizes` many, in one array."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class Block:
    """The lists of a block of documents: for each term, the documents that hold it by falling impact."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, impacts: np.ndarray, distinct: int) -> None:
        """`terms` and `impacts` hold the postings of one document after the other, `sizes` how many each has."""
        self.ids, self.terms, self.impacts = ids, terms, impacts
        self.sizes, self.first = sizes, np.cumsum(sizes) - sizes
        order = np.lexsort((-impacts, terms))
        self.positions = np.empty(terms.size, np.int64)
        self.positions[order] = np.arange(terms.size)
        self.listed = np.repeat(np.arange(ids.size), sizes)[order]
        self.falling = np.append(impacts[order], 0)
        self.starts = np.searchsorted(terms[order], np.arange(distinct + 1))
        self.uses, self.unseen = np.zeros(distinct, np.int64), np.ones(terms.size, bool)

    def best(self, terms: np.ndarray, uses: np.ndarray, k: int, least: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the documents that can be among the k best for a query, if k others score `least`."""
        starts, stops = self.starts[terms], self.starts[terms + 1]
        scores, met = np.zeros(self.ids.size, np.int64), np.zeros(self.ids.size, bool)
        best, read, step = starts.copy(), starts, STEP
        self.uses[terms] = uses
        while True:
            until = np.minimum(read + step, stops)
            new = np.zeros(self.ids.size, bool)
            new[self.listed[_ranges(read, until - read)]] = True
            new = np.flatnonzero(new & ~met)
            met[new] = True
            # Direct access: the impacts and positions of the new documents in all lists of the query.
            own = _ranges(self.first[new], self.sizes[new])
            sums = np.append(0, np.cumsum(self.uses[self.terms[own]] * self.impacts[own]))
            ends = np.cumsum(self.sizes[new])
            scores[new] = sums[ends] - sums[ends - self.sizes[new]]
            self.unseen[self.positions[own]] = False
            for i in np.flatnonzero(best < stops):
                ahead = self.unseen[best[i]:stops[i]]
                next_unseen = ahead.argmax()
                best[i] += next_unseen if ahead[next_unseen] else ahead.size
            beyond = int((uses * self.falling[best])[best < stops].sum())
            if new.size and np.count_nonzero(met) >= k:
                least = max(least, int(np.partition(scores, -k)[-k]))
            if beyond == 0 or beyond < least:
                break
            read, step = until, 2 * step
        self.uses[terms], self.unseen[:] = 0, True
        found = np.flatnonzero(scores >= max(1, least))
        return self.ids[found], scores[found]


def _postings(texts: pa.Array, terms: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For one stretch of texts after another: their numbers of terms and of postings, and the postings."""
    for _, hashes, ends in word_hashes(texts, ALPHANUMERIC):
        at = np.searchsorted(terms, hashes)
        held = np.flatnonzero(np.append(terms, np.uint64(0))[at] == hashes) if terms.size else np.zeros(0, np.int64)
        owner = np.repeat(np.arange(ends.size - 1), np.diff(ends))[held]
        pairs, times = np.unique(owner * (terms.size + 1) + at[held], return_counts=True)
        owner, term = np.divmod(pairs, terms.size + 1)
        yield np.diff(ends), np.bincount(owner, minlength=ends.size - 1), term, times


def _with_postings(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """For each of `docs` that has terms: doc_id, its number of terms, and which of `terms` it holds how often."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)  # 8 bytes for each different term of one pass

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            first = 0
            for lengths, sizes, term, times in _postings(batch.column(1), shared.value):
                offsets = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (term, times)]
                ids = batch.column(0).slice(first, lengths.size)
                yield pa.RecordBatch.from_arrays([ids, pa.array(lengths, pa.int64()), *lists],
                                                 ["doc_id", "length", "terms", "times"]).filter(pa.array(lengths > 0))
                first += lengths.size

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, _FOUND)


def _blocks(batches: Iterator[pa.RecordBatch], corpus: Corpus) -> Iterator[Block]:
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in slices(batches):
        held.append(batch)
        size += len(batch.column(2).flatten())
        if size >= POSTINGS:
            yield _block(held, corpus)
            held, size = [], 0
    if held:
        yield _block(held, corpus)


def _block(batches: list[pa.RecordBatch], corpus: Corpus) -> Block:
    columns = [pa.concat_arrays([b.column(i) for b in batches]) for i in range(4)]
    ids, lengths = columns[0].fill_null(_LAST).to_numpy(), columns[1].to_numpy()
    sizes = columns[2].value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    terms, times = (c.flatten().to_numpy().astype(np.int64) for c in columns[2:])
    return Block(ids, sizes, terms, corpus.impacts(np.repeat(lengths, sizes), terms, times), corpus.weights.size)


def _searched(found: DataFrame, queries: Queries, corpus: Corpus, k: int) -> DataFrame:
    """The k best documents for each query among those of each task: query, doc_id, score."""
    shared = found.sparkSession.sparkContext.broadcast((queries.uses, corpus))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses, totals = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(uses)
        for block in _blocks(batches, totals):
            for i, query in enumerate(uses):
                ids, scores = best[i]
                more = block.best(*query, k, int(scores[k - 1]) if scores.size == k else 0)
                ids, scores = np.append(ids, more[0]), np.append(scores, more[1])
                order = np.lexsort((ids, -scores))[:k]
                best[i] = ids[order], scores[order]
        for i, (ids, scores) in enumerate(best):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(ids.size, i), pa.int32()), pa.array(ids, mask=ids == _LAST),
                                              pa.array(scores)], ["query", "doc_id", "score"])

    return found.mapInArrow(search, _RANKED)


def ranked(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The k best of `docs` (doc_id, text) for each of `items` (item_id, text): item_id, rank from 1, doc_id, score.

    Terms are the longest stretches of letters and digits, where A to Z count as a to z and every character beyond
    ASCII as a letter.  A term weighs more the fewer documents hold it.  Its repeats in a document add ever less,
    and the less the longer the document is.  Scores are whole numbers.  Equal scores are ranked by doc_id, NULL last.

    NULL texts and texts without terms are found by no item and find nothing.  Each row of `items` is searched
    for by itself, so repeated ids repeat their ranking.  Terms are compared by 64-bit hashes.
    """
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = size // QUERY_BYTES + 1
    rows = items.select("item_id", "text").withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)))
    results = [_one_pass(docs, rows.where(F.col("part") == i).drop("part"), k) for i in range(passes)]
    return reduce(DataFrame.unionAll, results)


def _one_pass(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    spark, wanted = docs.sparkSession, items.collect()  # about QUERY_BYTES
    queries = Queries.of([text for _, text in wanted])
    found = written(_with_postings(docs, queries.terms), "postings")
    documents, terms = found.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = np.zeros(queries.terms.size, np.int64)
    for term, count in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = count
    best = _searched(found, queries, Corpus.of(documents, terms, holding), k)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    placed = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(wanted)],
                                  StructType([StructField("query", IntegerType()), items.schema["item_id"]]))
    return placed.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
